"""Models fitted from signal means and covariances, which are computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, when

from sojourn.functions.values import nan_to_null

SCORED_SIGNALS = ("current_amp", "temp1", "temp2", "cw_cv", "dp_level")

# For these signals, an exact 0 is the fill value before the day's first sample, not a measurement.
_NONZERO_SIGNALS = ("temp1", "temp2", "dp_level")

# Signals count as linearly dependent if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Mean vector and population covariance matrix of a set of columns."""

    columns: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns``, which must be non-null. Constant columns get exactly zero covariance."""
        upper_indices = np.triu_indices(len(columns))
        mean, has_variance, upper_covariances = df.agg(
            array(*[avg(name) for name in columns]),
            array(*[F.min(name) < F.max(name) for name in columns]),
            array(*[covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices)]),
        ).first()
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = np.array(
            upper_covariances, dtype=float
        )
        has_variance = np.array(has_variance, dtype=bool)
        return cls(
            columns,
            np.array(mean, dtype=float),
            np.where(np.outer(has_variance, has_variance), covariance, 0),
        )

    def first(self, count: int) -> "Moments":
        """Return the moments of the first ``count`` columns."""
        return Moments(
            self.columns[:count], self.mean[:count], self.covariance[:count, :count]
        )

    def whitening(self) -> np.ndarray | None:
        """Return a whitening matrix ``W`` where ``W.T @ W`` is the inverse covariance, or None if not invertible.

        It is derived from the correlation matrix, so the singularity check doesn't depend on the signals' units.
        """
        stddev = np.sqrt(np.diag(self.covariance))
        if not (np.isfinite(self.covariance).all() and stddev.all()):
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance / np.outer(stddev, stddev)
        )
        if eigenvalues[0] < _MIN_EIGENVALUE:
            return None
        return (eigenvectors / np.sqrt(eigenvalues)).T / stddev

    def weighted_deviation(self, weights: np.ndarray) -> Column:
        """Return the weighted sum of a row's deviations from the means."""
        terms = zip(self.columns, self.mean.tolist(), weights.tolist())
        return sum((col(name) - mean) * weight for name, mean, weight in terms)


def impute_signal(
    frames: DataFrame,
    target: str = "temp2",
    predictors: Sequence[str] = ("temp1", "current_amp"),
) -> DataFrame:
    """Impute missing ``target`` values using a least-squares fit over all complete rows.

    The estimates are null if the fit has no unique solution.
    """
    signals = [*predictors, target]
    measurements = _select_measured_signals(frames, signals).dropna(
        subset=list(predictors)
    )
    moments = Moments.of(measurements.dropna(subset=[target]), signals)
    predictor_moments = moments.first(len(predictors))
    whitening = predictor_moments.whitening()

    estimate = lit(None).cast("double")
    if whitening is not None:
        coefficients = whitening.T @ whitening @ moments.covariance[-1, :-1]
        estimate = predictor_moments.weighted_deviation(coefficients) + float(
            moments.mean[-1]
        )
    return measurements.filter(col(target).isNull()).select(
        "run_id", "ts", estimate.alias(f"{target}_estimate")
    )


def score_run_anomalies(
    frames: DataFrame,
    signals: Sequence[str] = SCORED_SIGNALS,
    anomaly_threshold: float = 15,
) -> DataFrame:
    """Score complete rows by squared Mahalanobis distance from the global mean and aggregate per run.

    The scores are null if the signals' covariance matrix is not invertible.
    """
    measurements = _select_measured_signals(frames, signals).dropna(
        subset=list(signals)
    )
    moments = Moments.of(measurements, signals)
    whitening = moments.whitening()

    score = lit(None).cast("double")
    if whitening is not None:
        score = sum(
            moments.weighted_deviation(component) ** 2 for component in whitening
        )
    return (
        measurements.select("run_id", score.alias("score"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("scored_rows"),
            avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
            F.sum((col("score") > anomaly_threshold).cast("long")).alias(
                "unusual_rows"
            ),
        )
    )


def measured_value(signal: str) -> Column:
    """Return the signal with NaN replaced by null. Zeros also become null for ``_NONZERO_SIGNALS``."""
    value = nan_to_null(signal)
    return when(value != 0, value) if signal in _NONZERO_SIGNALS else value


def _select_measured_signals(frames: DataFrame, signals: Sequence[str]) -> DataFrame:
    return frames.select(
        "run_id", "ts", *[measured_value(name).alias(name) for name in signals]
    )
