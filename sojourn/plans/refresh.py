"""Incrementally refresh stored results, recomputing only what a change can affect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sojourn.operators.alignment import UNIT_DAY_KEY
from sojourn.operators.classify import classify_frames
from sojourn.operators.runs import (
    collect_day_ranges,
    get_candidate_days,
    filter_runs_by_unit_days,
)
from sojourn.operators.scaling import apply_bloom_filter
from sojourn.operators.totals import summarise_dwell, aggregate_intervals
from sojourn.plans.dwell_report import find_intervals
from sojourn.rules import Rule
from sojourn.scratch import checkpointed
from sojourn.sinks.append_table import AppendTable
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import prune_scan, filter_by_day_ranges
from sojourn.sources.metadata import Metadata


def refresh_summaries(
    readings: DataFrame | AppendTable,
    new_readings: DataFrame,
    metadata: Metadata,
    rules: Sequence[Rule],
    summaries: KeyedTable,
) -> None:
    """Update ``summaries`` after ``new_readings`` have been added to ``readings``.

    One sample can affect its unit's whole day, because values are forward-filled and the day ends with the sensor
    that stops reporting first. Every run that overlaps an affected day is therefore recomputed, using only its
    unit's readings for the days it needs. Summaries of rules that no longer fire are deleted.
    """
    runs = checkpointed(filter_runs_by_unit_days(metadata.runs, new_readings))
    days = collect_day_ranges(runs)
    pruned = (
        readings.read_days(days)
        if isinstance(readings, AppendTable)
        else filter_by_day_ranges(readings, days)
    )
    pruned = prune_scan(pruned, runs, "code")
    unit_days = checkpointed(get_candidate_days(runs, pruned.select(*UNIT_DAY_KEY)))
    # Bloom filter false positives match none of the runs, so alignment drops them.
    intervals = find_intervals(
        apply_bloom_filter(pruned, unit_days, UNIT_DAY_KEY), metadata.tags, runs, rules
    )
    summaries.replace(summarise_dwell(intervals, runs), scope=runs.select("run_id"))


def compare_rules(
    old_rules: Sequence[Rule], new_rules: Sequence[Rule]
) -> dict[str, str]:
    """Map each rule id to ``added``, ``removed``, ``changed`` or ``unchanged``."""
    old_by_id = {rule.rule_id: rule for rule in old_rules}
    outcomes = dict.fromkeys(old_by_id, "removed")
    for rule in new_rules:
        if rule.rule_id not in old_by_id:
            outcomes[rule.rule_id] = "added"
        else:
            outcomes[rule.rule_id] = (
                "unchanged" if rule.fires_like(old_by_id[rule.rule_id]) else "changed"
            )
    return outcomes


def switch_rules(
    frames: DataFrame,
    old_rules: Sequence[Rule],
    new_rules: Sequence[Rule],
    intervals: KeyedTable,
) -> DataFrame:
    """Migrate an interval table from ``old_rules`` to ``new_rules`` without re-evaluating unchanged rules.

    Returns:
        One row per rule with its ``outcome``, interval count and total duration in seconds, as read
        from the table before and after the update.
    """
    outcomes = compare_rules(old_rules, new_rules)
    stale_rule_ids = [
        rule_id for rule_id, outcome in outcomes.items() if outcome != "unchanged"
    ]
    old_intervals = intervals.read()
    intervals.replace(
        classify_frames(
            frames, [rule for rule in new_rules if rule.rule_id in stale_rule_ids]
        ),
        scope=col("rule_id").isin(stale_rule_ids),
    )

    report = intervals.spark.createDataFrame(
        list(outcomes.items()), "rule_id string, outcome string"
    )
    for prefix, df in (("old", old_intervals), ("new", intervals.read())):
        totals = aggregate_intervals(df, "rule_id").toDF(
            "rule_id", f"{prefix}_intervals", f"{prefix}_s"
        )
        report = report.join(totals, "rule_id", "left")
    return report.fillna(0)
