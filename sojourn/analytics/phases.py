"""The phases of a run: before, during and at the end of operation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from sojourn.operators.intervals import value_stretches
from sojourn.operators.timeline import to_timeline
from sojourn.rules import BEFORE, DURING, ENDING, bind_parameters

# Default thresholds for analyses that aren't tied to a rule.
PHASE_THRESHOLDS = {"ampsum": 100, "amp": 5, "amp1": 10, "amp2": 20}


def segment_runs_by_phase(
    frames: DataFrame, thresholds: Mapping[str, float] = PHASE_THRESHOLDS
) -> DataFrame:
    """Split each run into intervals whose ``phase`` is B, D, E or ``none``."""
    predicates = {"B": BEFORE, "E": ENDING, "D": DURING}
    phase_cases = [
        when(expr(bind_parameters(sql, thresholds)), phase)
        for phase, sql in predicates.items()
    ]
    timeline = to_timeline(frames).withColumn(
        "phase", coalesce(*phase_cases, lit("none"))
    )
    return value_stretches(timeline, "phase").select(
        "run_id", "start_time", "end_time", "phase", "duration_s", "row_count"
    )
