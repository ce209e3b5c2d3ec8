"""Evaluate rules to find the intervals in which each condition is true.

All rules are evaluated in one projection, and only their flags and the level signal are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    explode_outer,
    expr,
    posexplode,
    second,
    sequence,
    size,
    when,
)

from sojourn.functions.literals import typed_literal, sql_literal
from sojourn.functions.names import column_names
from sojourn.functions.times import MINUTE_S, epoch_second, floor_div
from sojourn.functions.values import rule_category
from sojourn.operators.coverage import build_minute_masks
from sojourn.operators.hunting import (
    LEVEL_SIGNAL,
    is_change_point,
    lookback_micros,
    narrow_to_segments,
)
from sojourn.operators.intervals import (
    INTERVAL_COLUMNS,
    find_flag_edges,
    pair_edges,
    value_for_flag,
    explode_active_flags,
)
from sojourn.operators.scaling import spread_by_size
from sojourn.operators.timeline import RUN_DAY_KEY, to_timeline
from sojourn.rules import Rule, get_threshold_rules
from sojourn.signals import REQUIRED_SIGNALS, are_present


def classify_frames(
    frames: DataFrame,
    rules: Sequence[Rule],
    required: Sequence[str] = REQUIRED_SIGNALS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the intervals in which each rule matches the prepared one-second frames.

    Triggers a count of ``frames`` to scale the number of partitions and keep task size bounded.

    Args:
        frames: ``run_id``, ``ts``, the signals and optionally ``present``; also ``plant_no`` if the
            rules are routed by plant.
        rules: usable rules from one or more rule sets.
        required: days missing any of these signals are skipped.
        keep: additional columns to return: ``log_day``, or any that are constant within a run and day.

    Returns:
        ``rule_set``, ``run_id``, ``rule_id``, ``start_time``, ``end_time`` and ``duration_s``. Both
        bounds are inclusive, and intervals are split at midnight.
    """
    timeline = to_timeline(frames).filter(are_present(*required))
    series_key = list(dict.fromkeys([*RUN_DAY_KEY, *keep]))
    return classify_timeline(timeline, rules, series_key, frames.count()).select(
        "rule_set", "run_id", "rule_id", *INTERVAL_COLUMNS, *keep
    )


def classify_timeline(
    timeline: DataFrame,
    rules: Sequence[Rule],
    series_key: Sequence[str] = RUN_DAY_KEY,
    row_count: int | None = None,
    flags: Column | None = None,
) -> DataFrame:
    """Return one row per series, ``rule_set``, ``rule_id`` and interval in which that rule matches.

    Pass ``row_count`` if the timeline isn't partitioned by series yet; it determines the partition count.
    Pass ``flags`` to reuse a precomputed ``rule_flags`` column.
    """
    flags = rule_flags(rules) if flags is None else flags.alias("flags")
    flagged = timeline.select(*series_key, "second", "last_second", LEVEL_SIGNAL, flags)
    hunting_rule_count = sum(rule.category.hunting for rule in rules)
    if row_count is not None:
        # Rows are replicated once per hunting rule in their phase, and there are two such phases.
        flagged = spread_by_size(
            flagged, row_count * max(hunting_rule_count // 2, 1), *series_key
        )
    if hunting_rule_count:
        edges = _edges_with_hunting(flagged, rules, series_key)
    else:
        edges = find_flag_edges(flagged, series_key)
    return pair_edges(edges, series_key).select(
        *series_key,
        value_for_flag([rule.rule_set for rule in rules], "string").alias("rule_set"),
        rule_id_of_flag(rules),
        *INTERVAL_COLUMNS,
    )


def rule_flags(rules: Sequence[Rule]) -> Column:
    """Build the ``flags`` array with one flag per rule. A hunting rule's flag marks only its phase."""
    predicates = ", ".join(rule.predicate for rule in rules)
    return expr(f"CAST(array({predicates}) AS array<boolean>) AS flags")


def rule_id_of_flag(rules: Sequence[Rule]) -> Column:
    """Look up the ``rule_id`` for a row's ``flag_no``."""
    return value_for_flag([rule.rule_id for rule in rules], "string").alias("rule_id")


def flag_seconds(frames: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per frame row and matching threshold rule, without a shuffle."""
    rules = get_threshold_rules(rules)
    return (
        explode_active_flags(
            to_timeline(frames).select("run_id", "ts", rule_flags(rules))
        )
        .select("run_id", "ts", rule_id_of_flag(rules))
        .withColumn("category", rule_category())
    )


def build_flag_matrix(frames: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each frame row's ``run_id`` and ``ts`` with a 0/1 column per rule, including hunting rules.

    ``column_names`` derives the column names from the rule ids. Intervals are computed first and aggregated
    into a bitmask per rule and minute, so each row needs only one lookup for all rules. Each task holds
    its masks in memory, so the join's partition count also scales with the number of frames.
    """
    column_mapping = column_names(
        [rule.rule_id for rule in rules], reserved=["run_id", "ts", "minute", "bit"]
    )
    masks_sql = ", ".join(
        f"bit_or(IF(rule_id = {sql_literal(rule_id)}, mask, 0))"
        for rule_id in column_mapping
    )
    minute_masks = (
        build_minute_masks(
            classify_frames(frames, rules, required=(), keep=["log_day"]),
            *RUN_DAY_KEY,
            "rule_id",
        )
        .groupBy(*RUN_DAY_KEY, "minute")
        .agg(expr(f"array({masks_sql}) AS masks"))
        .drop("log_day")
    )
    minute = floor_div(epoch_second("ts"), MINUTE_S).alias("minute")
    flag_exprs = [
        f"coalesce(int(getbit(masks[{index}], bit)), 0) AS `{name}`"
        for index, name in enumerate(column_mapping.values())
    ]
    frame_rows = frames.select("run_id", "ts", minute, second("ts").alias("bit"))
    join_key = ["minute", "run_id"]
    row_count = frames.count()
    frame_rows, minute_masks = (
        spread_by_size(df, row_count, *join_key) for df in (frame_rows, minute_masks)
    )
    return frame_rows.join(
        minute_masks.hint("shuffle_hash"), join_key, "left"
    ).selectExpr("run_id", "ts", *flag_exprs)


def assess_rule_readiness(frames: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Check whether each rule's input signals were logged for each run and day.

    ``status`` is ``day_skipped`` if a required signal is missing, ``rule_skipped`` if one of the rule's
    own signals is missing, and ``ready`` otherwise. ``absent_signals`` lists the missing signals.
    """
    signals_per_rule = [
        sorted({*REQUIRED_SIGNALS, *rule.category.signals}) for rule in rules
    ]
    exploded_rules = posexplode(
        typed_literal(signals_per_rule, "array<array<string>>")
    ).alias("flag_no", "needed")
    missing_signals = array_except("needed", "present")
    status = (
        when(~are_present(*REQUIRED_SIGNALS), "day_skipped")
        .when(size(missing_signals) > 0, "rule_skipped")
        .otherwise("ready")
    )
    return (
        to_timeline(frames)
        .select(*RUN_DAY_KEY, "present")
        .distinct()
        .select("*", exploded_rules)
        .select(
            *RUN_DAY_KEY,
            rule_id_of_flag(rules),
            status.alias("status"),
            array_join(missing_signals, ",").alias("absent_signals"),
        )
    )


def _edges_with_hunting(
    flagged: DataFrame, rules: Sequence[Rule], series_key: Sequence[str]
) -> DataFrame:
    """Apply ``find_flag_edges``, restricting each hunting rule's phase to segments where the level is unstable."""
    hunting_rules = {
        flag_no: rule for flag_no, rule in enumerate(rules) if rule.category.hunting
    }
    lookbacks = [None] * len(rules)
    jump_thresholds = [None] * len(rules)
    for flag_no, rule in hunting_rules.items():
        lookbacks[flag_no] = lookback_micros(rule.parameters["dpl1"])
        jump_thresholds[flag_no] = rule.parameters["dpl2"]
    in_hunting_phase = expr(
        " OR ".join(f"flags[{flag_no}]" for flag_no in hunting_rules)
    )

    # Each second with a null level is a separate change point, so explode those spans to one row per second.
    is_null_span = in_hunting_phase & expr(
        f"{LEVEL_SIGNAL} IS NULL AND last_second > second"
    )
    null_level_seconds = explode_outer(
        when(is_null_span, sequence("second", "last_second"))
    )
    expanded = flagged.withColumn("blind_second", null_level_seconds).withColumns(
        {name: coalesce("blind_second", name) for name in ("second", "last_second")}
    )

    edges = (
        find_flag_edges(
            expanded, series_key, notable=in_hunting_phase & is_change_point(series_key)
        )
        .withColumns(
            {
                "lookback": value_for_flag(lookbacks, "long"),
                "jump": value_for_flag(jump_thresholds, "double"),
            }
        )
        .filter("opens OR closes OR lookback IS NOT NULL")
    )
    return narrow_to_segments(edges, [*series_key, "flag_no"])
