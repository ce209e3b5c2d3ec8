"""Overheating analysis: severity metrics, hysteresis alarms and threshold calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from sojourn.analytics.phases import PHASE_THRESHOLDS
from sojourn.functions.times import at_second
from sojourn.operators.classify import rule_flags, rule_id_of_flag
from sojourn.operators.intervals import (
    INTERVAL_COLUMNS,
    find_flag_islands,
    value_for_flag,
    track_flags,
)
from sojourn.operators.scaling import spread_by_size
from sojourn.operators.timeline import (
    RUN_DAY_KEY,
    series_window,
    to_timeline,
    cumulative_window,
)
from sojourn.rules import DURING, HOT, VALVE, Rule, bind_parameters
from sojourn.signals import are_present


@dataclass(frozen=True)
class ThresholdGrid:
    """A zero-indexed grid of ``count`` temperature thresholds, ``step`` apart and starting at ``lowest``."""

    lowest: float
    step: float
    count: int

    def limit(self, index: Column) -> Column:
        """Return the threshold at ``index``."""
        return index * self.step + self.lowest

    def exceeded(self) -> Column:
        """Count the thresholds that the hotter probe exceeds during operation; 0 outside operation.

        The count encodes a row's flags for all thresholds, so searches need not duplicate rows per threshold.
        """
        is_operating = expr(
            f"{bind_parameters(DURING, PHASE_THRESHOLDS)} AND {bind_parameters(VALVE, {'pv': 'ON'})}"
        )
        max_temp = when(
            is_operating & are_present("temp1", "temp2"), greatest("temp1", "temp2")
        )
        steps = greatest((max_temp - self.lowest) / self.step, lit(0))
        return ceil(least(steps, lit(self.count))).cast("int")


SWEEP_THRESHOLDS = ThresholdGrid(lowest=70, step=1, count=30)
CALIBRATION_THRESHOLDS = ThresholdGrid(lowest=0, step=0.25, count=801)


def compute_overheat_severity(frames: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the overheat rules' intervals with their peak temperature and ``degree_seconds`` over the threshold."""
    rules = [rule for rule in rules if HOT in rule.category.tests]
    tz1, tz2 = (
        value_for_flag([rule.parameters[name] for rule in rules], "double")
        for name in ("tz1", "tz2")
    )
    flagged = to_timeline(frames).select(
        *RUN_DAY_KEY, "second", "temp1", "temp2", rule_flags(rules)
    )
    max_temp = greatest("temp1", "temp2")
    return (
        find_flag_islands(flagged, RUN_DAY_KEY)
        .groupBy(*RUN_DAY_KEY, "flag_no", "island")
        .agg(
            at_second("log_day", F.min("second")).alias("start_time"),
            at_second("log_day", F.max("second")).alias("end_time"),
            F.max(max_temp).alias("peak_temp"),
            at_second("log_day", min_by("second", struct(-max_temp, "second"))).alias(
                "peak_time"
            ),
            F.sum(greatest(col("temp1") - tz1, col("temp2") - tz2)).alias(
                "degree_seconds"
            ),
        )
        .select(
            "run_id",
            rule_id_of_flag(rules),
            "start_time",
            "end_time",
            "peak_temp",
            "peak_time",
            "degree_seconds",
        )
    )


def detect_hysteresis_alarms(
    frames: DataFrame,
    signal: str = "temp1",
    on_threshold: float = 90,
    off_threshold: float = 87,
    min_duration_s: int = 30,
) -> DataFrame:
    """Detect alarm intervals, latching the state between the two thresholds so that noise doesn't split them."""
    state_update = when(col(signal) > on_threshold, True).when(
        col(signal) < off_threshold, False
    )
    latched = (
        to_timeline(frames)
        .select(*RUN_DAY_KEY, "second", "last_second", state_update.alias("switch"))
        .withColumn(
            "alarm",
            last("switch", ignorenulls=True).over(cumulative_window(RUN_DAY_KEY)),
        )
    )
    alarms = track_flags(latched, {"alarm": col("alarm")})
    return alarms.filter(col("duration_s") >= min_duration_s).select(
        "run_id", *INTERVAL_COLUMNS
    )


def sweep_thresholds(
    frames: DataFrame, thresholds: ThresholdGrid = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count overheat intervals, their total seconds and the affected runs per unit and candidate threshold.

    A row continues an interval for each threshold that both it and the previous row exceed.
    It starts a new interval for each additional threshold that it exceeds.
    """
    transitions = (
        _count_exceeded_thresholds(frames, thresholds)
        .groupBy("code", *RUN_DAY_KEY, "exceeded", "continued")
        .agg(F.count("*").alias("rows"), F.sum("step_s").alias("step_s"))
    )
    start_count_sql = "IF(number >= continued AND number < exceeded, rows, 0)"
    return (
        transitions.withColumn(
            "number", explode(sequence(lit(0), lit(thresholds.count - 1)))
        )
        .groupBy("code", thresholds.limit(col("number")).alias("temp_limit"))
        .agg(
            expr(f"sum({start_count_sql}) AS interval_count"),
            expr(
                f"sum(IF(number < continued, step_s, {start_count_sql})) AS duration_s"
            ),
            expr("count(DISTINCT IF(number < exceeded, run_id, NULL)) AS run_count"),
        )
    )


def calibrate_threshold(
    frames: DataFrame,
    thresholds: ThresholdGrid = CALIBRATION_THRESHOLDS,
    sustained_s: int = 60,
    max_alarm_pct: float = 2,
) -> DataFrame:
    """Find each unit's lowest threshold whose alarms of ``sustained_s`` or more stay within ``max_alarm_pct``.

    All thresholds are evaluated in one pass. A second is *sustained* for a threshold if that threshold was
    exceeded throughout the trailing ``sustained_s`` seconds. An alarm is long enough if and only if it has
    sustained seconds, and its duration is their count plus the lead-in before the first one.
    """
    lead_in_sql = f"IF(sustained > before, {sustained_s - 1:d} * times, 0)"

    # The alarm time for threshold index k is the sum of ``added_s`` over all indices above k.
    histogram = (
        _count_sustained_seconds(
            _count_exceeded_thresholds(frames, thresholds), sustained_s
        )
        .selectExpr(
            "code",
            f"""stack(2, sustained, seconds + {lead_in_sql}, rows,
                         before, -{lead_in_sql}, 0L) AS (number, added_s, rows)""",
        )
        .groupBy("code", "number")
        .agg(F.sum("added_s").alias("added_s"), F.sum("rows").alias("rows"))
    )
    unit_window = Window.partitionBy("code")
    higher_index_window = unit_window.orderBy(desc("number")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    index, alarm_s = col("number"), col("alarm_s")
    qualifies = (index < thresholds.count) & (
        alarm_s * 100 <= col("frame_rows") * max_alarm_pct
    )
    return (
        histogram.withColumn(
            "alarm_s", zeroifnull(F.sum("added_s").over(higher_index_window))
        )
        .withColumn("frame_rows", F.sum("rows").over(unit_window))
        .groupBy("code", "frame_rows")
        .agg(
            thresholds.limit(F.min(when(qualifies, index))).alias("temp_limit"),
            F.max(when(qualifies, alarm_s)).alias("alarm_s"),
        )
    )


def _count_exceeded_thresholds(
    frames: DataFrame, thresholds: ThresholdGrid
) -> DataFrame:
    """Count the thresholds each row ``exceeded`` and those ``continued`` from the previous row, ``step_s`` earlier."""
    window = series_window(RUN_DAY_KEY)
    counts = to_timeline(frames).select(
        "code", *RUN_DAY_KEY, "second", thresholds.exceeded().alias("exceeded")
    )
    return spread_by_size(counts, frames.count(), *RUN_DAY_KEY).select(
        "*",
        least("exceeded", lag("exceeded", 1, 0).over(window)).alias("continued"),
        coalesce(col("second") - lag("second").over(window), lit(1)).alias("step_s"),
    )


def _count_sustained_seconds(exceedances: DataFrame, sustained_s: int) -> DataFrame:
    """Count ``seconds`` and frame ``rows`` by the number of ``sustained`` thresholds.

    Results are also grouped by the previous second's value, ``before``, and ``times`` counts each such
    transition. Gaps in the frame are expanded to at most one window of rows; the remainder becomes a weight.
    """
    offset = explode(expr(f"sequence(0, least(step_s - 1, {sustained_s:d}))"))
    window = series_window(RUN_DAY_KEY)
    rolling_min = F.min("exceeded").over(window.rowsBetween(1 - sustained_s, 0))
    return (
        exceedances.withColumn("back", offset)
        .selectExpr(
            "code",
            *RUN_DAY_KEY,
            "second - back AS second",
            "IF(back = 0, exceeded, continued) AS exceeded",
            "back = 0 AS is_row",
            f"IF(back = 1, greatest(step_s - {sustained_s:d}, 1), 1) AS weight",
        )
        .withColumn(
            "sustained",
            when(row_number().over(window) >= sustained_s, rolling_min).otherwise(0),
        )
        .withColumn("before", lag("sustained", 1, 0).over(window))
        .groupBy("code", *RUN_DAY_KEY, "sustained", "before")
        .agg(
            F.count("*").alias("times"),
            F.sum("weight").alias("seconds"),
            count_if("is_row").alias("rows"),
        )
    )
