"""Dwell time that depends on stale values, forward-filled after a sensor stopped reporting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, greatest, least, lit

from sojourn.functions.times import inclusive_seconds
from sojourn.operators.alignment import ALIGNED_SERIES_KEY, align_runs
from sojourn.operators.classify import classify_timeline, rule_flags
from sojourn.operators.hunting import LEVEL_SIGNAL
from sojourn.rules import Category, Rule
from sojourn.scratch import checkpointed
from sojourn.signals import REQUIRED_SIGNALS, SIGNALS

# The signals that a hunting rule reads.
HUNTING_SIGNALS = ("current_amp", "amp_sum", "dp_level")


def compute_stale_dwell(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    rules: Sequence[Rule],
    max_age_s: int = 600,
) -> DataFrame:
    """Compute total dwell time (``duration_s``) and its stale portion (``stale_s``, ``stale_pct``) per run and rule.

    A value is stale once its sample is more than ``max_age_s`` old. For a threshold rule, a second is stale if
    the rule would fail without the stale values; for a hunting rule, if any of its input signals is
    stale. Stale seconds are tracked as additional flags, in the same pass as the rules themselves.
    """
    timeline = align_runs(
        readings, tags, runs, required=REQUIRED_SIGNALS, sample_times=True
    )
    timeline = _with_staleness_flags(
        _split_at_expiry(timeline, max_age_s), rules, max_age_s
    )
    dwell_rules = [replace(rule, rule_set="held") for rule in rules]
    stale_rules = [
        Rule("doubted", rule.rule_id, Category((f"doubts[{i}]",)), {})
        for i, rule in enumerate(rules)
    ]
    flags = concat("flags", "doubts")
    intervals = checkpointed(
        classify_timeline(
            timeline, [*dwell_rules, *stale_rules], ALIGNED_SERIES_KEY, flags=flags
        )
    )
    dwell = intervals.filter("rule_set = 'held'")
    stale = intervals.filter("rule_set = 'doubted'")

    # A threshold rule's stale intervals lie inside its dwell intervals. A hunting rule's must be clipped to them;
    # there are only a few hundred per day, as each follows a reporting gap.
    key = ["run_id", "rule_id"]
    is_hunting = col("rule_id").isin(
        [rule.rule_id for rule in rules if rule.category.hunting]
    )
    stale_hunting = stale.filter(is_hunting).selectExpr(
        *key, "log_day", "start_time AS since", "end_time AS until"
    )
    overlap_s = inclusive_seconds(
        greatest("start_time", "since"), least("end_time", "until")
    )
    durations = (
        dwell.selectExpr(*key, "duration_s", "0L AS stale_s")
        .union(stale.filter(~is_hunting).selectExpr(*key, "0L", "duration_s"))
        .union(
            dwell.join(stale_hunting, [*key, "log_day"])
            .filter(overlap_s > 0)
            .select(*key, lit(0), overlap_s)
        )
    )
    totals = durations.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in ("duration_s", "stale_s")]
    )
    return totals.withColumn("stale_pct", expr("100 * stale_s / duration_s"))


def _split_at_expiry(timeline: DataFrame, max_age_s: int) -> DataFrame:
    """Split each timeline row wherever one of its values becomes stale."""
    expiries = [f"sampled[{i}] + {max_age_s + 1:d}" for i in range(len(SIGNALS))]
    splits_sql = ", ".join(
        f"IF({expiry} > second AND {expiry} <= last_second, {expiry}, second)"
        for expiry in expiries
    )
    starts_sql = "IF(array_max(cuts) = second, array(second), sort_array(array_union(cuts, array(second))))"
    return (
        timeline.selectExpr("*", f"array({splits_sql}) AS cuts")
        .selectExpr("*", f"{starts_sql} AS starts")
        # Without "outer", Spark would add a non-empty filter that recomputes the split points several times.
        .selectExpr("*", "posexplode_outer(starts) AS (piece, start)")
        .withColumns(
            {
                "second": col("start"),
                "last_second": expr(
                    "coalesce(get(starts, piece + 1) - 1, last_second)"
                ),
            }
        )
    )


def _with_staleness_flags(
    timeline: DataFrame, rules: Sequence[Rule], max_age_s: int
) -> DataFrame:
    """Add the rule ``flags`` and a ``doubts`` array marking which flags would depend on stale values.

    Stale values are set to null in every signal except the level, which hunting detection still reads.
    """
    is_stale = {name: f"get(stale, {i})" for i, name in enumerate(SIGNALS)}
    stale_predicates = [
        (
            " OR ".join(is_stale[name] for name in HUNTING_SIGNALS)
            if rule.category.hunting
            else f"get(flags, {flag_no}) AND NOT {rule.predicate}"
        )
        for flag_no, rule in enumerate(rules)
    ]
    # A lambda keeps this projection out of whole-stage codegen. If fused, the two rule evaluations would generate
    # a method too large for the JVM to JIT-compile.
    stale_flags = expr(
        f"transform(sampled, sample -> (second > sample + {max_age_s:d}) IS TRUE) AS stale"
    )
    return (
        timeline.select(
            "*", stale_flags, rule_flags(rules), col(LEVEL_SIGNAL).alias("held_level")
        )
        .withColumns(
            {name: expr(f"IF({is_stale[name]}, NULL, {name})") for name in SIGNALS}
        )
        .withColumn(
            "doubts",
            expr(f"CAST(array({', '.join(stale_predicates)}) AS array<boolean>)"),
        )
        .withColumn(LEVEL_SIGNAL, col("held_level"))
    )
