"""Predict the risk of the liquid overheating at one-minute intervals.

Frames are pre-aggregated to one row per run and minute before any shuffle. A logistic regression
on temperature, recent temperature trend and load is trained on the earlier runs; the latest runs are
held out for evaluation.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, coalesce, col, exp, lit, when

from sojourn.functions.times import DAY_S, MINUTE_S, epoch_second, from_epoch_second
from sojourn.functions.values import nan_to_null
from sojourn.operators.scaling import (
    prepare_lookup,
    with_overlapping_blocks,
    with_positions,
)
from sojourn.scratch import checkpointed

HISTORY_MINUTES = 10

# Each feature is (SQL expression, lower bound, upper bound). Clipping limits the effect of outliers.
# ``margin`` is the distance below the threshold. Nulls are filled with 0.
_FEATURE_SPECS = {
    "within_30": ("30 - margin", 0, 30),
    "within_15": ("15 - margin", 0, 15),
    "within_5": ("5 - margin", 0, 5),
    "rise_1": ("nullif(temp1, 0) - nullif(temp1_1_ago, 0)", -10, 10),
    "rise_3": ("nullif(temp1, 0) - nullif(temp1_3_ago, 0)", -10, 10),
    "below_recent_peak": ("recent_peak - nullif(temp1, 0)", 0, 20),
    "other_probe_ahead": ("nullif(temp2, 0) - nullif(temp1, 0)", -5, 5),
    "load": ("current_amp", 0, 30),
    "cooling": ("cw_cv / 10", 0, 10),
}


def predict_overheat_risk(
    frames: DataFrame,
    threshold: float = 90,
    horizon_minutes: int = 5,
    test_fraction: float = 0.25,
) -> DataFrame:
    """Predict the ``risk`` of ``temp1`` exceeding ``threshold``, for each whole minute it is at or below it.

    ``overheats`` is true if the threshold was exceeded within the horizon, and ``held_out`` marks runs
    excluded from training. Features use only rows of the same run up to the prediction time.
    """
    resampled = checkpointed(_resample_by_minute(frames))
    examples = checkpointed(
        _build_examples(resampled, threshold, horizon_minutes).join(
            prepare_lookup(_train_test_split(resampled, test_fraction)), "run_id"
        )
    )
    risk = _fit_risk_model(examples.filter("NOT held_out"))
    return examples.select("run_id", "ts", "held_out", "overheats", risk.alias("risk"))


def _resample_by_minute(frames: DataFrame) -> DataFrame:
    """Sample each run's signals on the minute, with the peak ``temp1`` of the minute ending at that point."""
    is_minute_boundary = col("second") % MINUTE_S == 0
    return (
        frames.withColumn("second", epoch_second("ts"))
        .groupBy("run_id", ceil(col("second") / MINUTE_S).alias("minute"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max(nan_to_null("temp1")).alias("peak"),
            *[
                F.max(when(is_minute_boundary, nan_to_null(name))).alias(name)
                for name in ("temp1", "temp2", "current_amp", "cw_cv")
            ],
        )
    )


def _build_examples(
    resampled: DataFrame, threshold: float, horizon_minutes: int
) -> DataFrame:
    window = Window.partitionBy("run_id", "block").orderBy("minute")
    future_peak = F.max("peak").over(window.rangeBetween(1, horizon_minutes))
    derived_columns = {
        "overheats": coalesce(future_peak > threshold, lit(False)),
        "margin": threshold - col("temp1"),
        "temp1_1_ago": F.max("temp1").over(window.rangeBetween(-1, -1)),
        "temp1_3_ago": F.max("temp1").over(window.rangeBetween(-3, -3)),
        "recent_peak": F.max("peak").over(window.rangeBetween(-HISTORY_MINUTES, 0)),
        "ts": from_epoch_second(col("minute") * MINUTE_S),
    }
    features = [
        f"least(greatest(coalesce({expr}, 0), {low}), {high}) AS {name}"
        for name, (expr, low, high) in _FEATURE_SPECS.items()
    ]
    return (
        with_overlapping_blocks(
            resampled, "minute", DAY_S // MINUTE_S, HISTORY_MINUTES, horizon_minutes
        )
        .withColumns(derived_columns)
        .filter("is_own AND margin >= 0")
        .selectExpr("run_id", "ts", "overheats", *features)
    )


def _train_test_split(resampled: DataFrame, test_fraction: float) -> DataFrame:
    runs = resampled.groupBy("run_id").agg(
        F.min("first_ts").alias("first_ts"), lit(0).alias("fleet")
    )
    run_count = runs.count()
    is_held_out = col("position") > run_count - math.ceil(run_count * test_fraction)
    ranked = with_positions(runs, ["fleet"], ["first_ts", "run_id"])
    return ranked.select("run_id", is_held_out.alias("held_out"))


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability expression, or a constant if either class is missing."""
    train_df = train_df.withColumn("label", col("overheats").cast("double"))
    base_rate = train_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return lit(base_rate or 0.0)
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURE_SPECS), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
        assembled_df
    )
    weights = zip(_FEATURE_SPECS, model.coefficients.toArray().tolist())
    log_odds = sum(col(name) * weight for name, weight in weights) + model.intercept
    return 1 / (1 + exp(-log_odds))
