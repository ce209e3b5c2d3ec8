"""Typical signal profiles from the start of a run to its end, as a baseline for new runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, nullif, when

from sojourn.functions.times import epoch_hour, inclusive_seconds, seconds_between
from sojourn.functions.values import nan_to_null
from sojourn.operators.runs import map_units_to_plants
from sojourn.operators.scaling import join_lookup, with_positions
from sojourn.scratch import written

# For each numeric signal, whether an exact 0 is just the fill value before its first sample.
ZERO_IS_FILL = {
    "current_amp": False,
    "amp_sum": False,
    "temp1": True,
    "temp2": True,
    "cw_cv": False,
    "dp_level": True,
}

BAND_QUANTILES = {"low_value": 0.1, "typical_value": 0.5, "high_value": 0.9}


def compute_quantile_bands(
    frames: DataFrame,
    equipment: DataFrame,
    quantiles: Mapping[str, float] = BAND_QUANTILES,
) -> DataFrame:
    """Compute exact quantiles of the per-run means for each plant, signal and ``progress_pct``.

    Run durations are normalized, so long and short runs have equal weight.
    """
    run_spans = frames.groupBy("run_id", "code").agg(
        F.min("ts").alias("first_ts"),
        inclusive_seconds(F.min("ts"), F.max("ts")).alias("span_s"),
    )
    run_spans = run_spans.join(map_units_to_plants(equipment), "code").drop("code")
    mean_aggs = [
        avg(
            nullif(nan_to_null(name), lit(0.0)) if is_fill else nan_to_null(name)
        ).alias(name)
        for name, is_fill in ZERO_IS_FILL.items()
    ]
    run_profiles = (
        join_lookup(frames, run_spans, ["run_id"], epoch_hour("ts"))
        .withColumn("elapsed_s", seconds_between("first_ts", "ts"))
        .groupBy(
            "plant_no",
            "run_id",
            expr("int(100 * elapsed_s div span_s) AS progress_pct"),
        )
        .agg(*mean_aggs)
        .unpivot(
            ["plant_no", "progress_pct"], list(ZERO_IS_FILL), "signal_name", "value"
        )
    )
    bands = compute_exact_quantiles(
        run_profiles, ["plant_no", "signal_name", "progress_pct"], quantiles
    )
    return bands.withColumnRenamed("count", "run_count")


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count`` and linearly interpolated ``quantiles`` of ``value`` per key, ignoring nulls.

    Spark's ``percentile`` holds all of a key's values in one task. Here they are ranked across tasks, and
    each value is weighted by how close its rank is to the quantile's position.
    """
    values = written(df.select(*keys, "value").dropna(subset="value"))
    ranked = with_positions(values, keys, ["value"])
    ranked = join_lookup(
        ranked, values.groupBy(*keys).count(), keys, expr("position div 1000000")
    )
    quantile_aggs = []
    for name, probability in quantiles.items():
        weight = 1 - F.abs(col("position") - 1 - probability * (col("count") - 1))
        quantile_aggs.append(F.sum(when(weight > 0, weight * col("value"))).alias(name))
    return ranked.groupBy(*keys, "count").agg(*quantile_aggs)
