"""Measure the period and strength of fast oscillations to distinguish control loop cycling from noise or drift."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sojourn.operators.hunting import LEVEL_SIGNAL
from sojourn.operators.scaling import repartition_by_keys
from sojourn.operators.timeline import RUN_DAY_KEY, to_timeline

# Amplitudes within this relative tolerance are treated as tied, and the shorter period is chosen.
_TIE_TOLERANCE = 1e-9


def find_dominant_periods(
    frames: DataFrame,
    signal: str = LEVEL_SIGNAL,
    periods: range = range(20, 301),
    min_values: int = 600,
) -> DataFrame:
    """Find which of ``periods`` (in seconds) has the largest Fourier ``amplitude``, per run and day.

    ``strength`` is the fraction of variance explained by that sinusoid. Nulls, zeros (the leading fill value) and
    missing seconds are skipped, not imputed. Days with fewer than ``min_values`` values or a constant signal are
    omitted. Each task loads one run-day at a time, which is at most 86,400 values.
    """

    def analyse_run_day(table: pa.Table) -> pa.Table:
        values = table["value"].to_numpy()
        is_eligible = len(values) >= min_values and values.min() < values.max()
        period, amplitude, strength = 0, 0.0, 0.0
        if is_eligible:
            amplitudes = _compute_amplitudes(
                table["second"].to_numpy(), values - values.mean(), sinusoids
            )
            peak_index = int(
                np.argmax(amplitudes >= amplitudes.max() * (1 - _TIE_TOLERANCE))
            )
            period = periods[peak_index]
            amplitude = amplitudes[peak_index]
            strength = amplitude**2 / (2 * values.var())
        result = {
            **{name: table[name][:1] for name in RUN_DAY_KEY},
            "value_count": [len(values)],
            "period_s": pa.array([period], pa.int32()),
            "amplitude": [amplitude],
            "strength": [strength],
        }
        return pa.table(result)[: int(is_eligible)]

    sinusoids = [np.exp(2j * np.pi * np.arange(period) / period) for period in periods]
    samples = (
        to_timeline(frames)
        .select(*RUN_DAY_KEY, "second", col(signal).alias("value"))
        .filter("value != 0")
    )
    schema = "run_id long, log_day date, value_count long, period_s int, amplitude double, strength double"
    return (
        repartition_by_keys(samples, *RUN_DAY_KEY)
        .groupBy(*RUN_DAY_KEY)
        .applyInArrow(analyse_run_day, schema)
    )


def _compute_amplitudes(
    seconds: np.ndarray, values: np.ndarray, sinusoids: list[np.ndarray]
) -> np.ndarray:
    """Compute the signal's Fourier amplitude for each sinusoid.

    Values a whole period apart have the same phase, so they are summed before taking the dot product.
    """
    length = np.ptp(seconds) + 1
    padded_series = np.zeros(length + max(map(len, sinusoids)))
    padded_series[seconds - seconds.min()] = values
    coefficients = [
        padded_series[: length + -length % len(s)].reshape(-1, len(s)).sum(axis=0) @ s
        for s in sinusoids
    ]
    return 2 * np.abs(coefficients) / len(values)
