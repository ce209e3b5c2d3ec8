"""Signal the end of a run's day so that the streaming trackers can evict its state.

Only the frame producer knows when a day is complete. It signals this with a *closing marker*: a control row with
a ``run_id``, any ``ts`` on that day and ``closes_day`` set to true. A marker is not treated as a frame. It takes
effect at the end of its micro-batch, so it may share a batch with the day's last frames, but must not arrive in an
earlier one. Duplicate markers and markers for unknown days have no effect.

A producer that doesn't track open days itself can close them periodically:

    days = filter_ended_days(read_tracked_days(spark, progress), production_runs, delivered_until)
    build_closing_markers(days).write.mode("append").parquet(source_dir)
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit

from sojourn.functions.literals import typed_literal
from sojourn.functions.times import DAY_S, at_second, midnight
from sojourn.storage import list_child_names
from sojourn.streaming.feeds import CLOSES_DAY, Progress


def build_closing_markers(run_days: DataFrame) -> DataFrame:
    """Build a marker per ``run_id`` and ``log_day``, to be written to the source directory of ``read_frame_stream``."""
    return run_days.select(
        "run_id", midnight("log_day").alias("ts"), lit(True).alias(CLOSES_DAY)
    )


def read_tracked_days(spark: SparkSession, progress: Progress) -> DataFrame:
    """Read the ``run_id`` and ``log_day`` keys in a tracker's state store as of its last committed batch."""
    if not list_child_names(spark, f"{progress.path}/commits"):
        return spark.createDataFrame([], "run_id bigint, log_day date")
    state = spark.read.format("statestore").load(progress.path)
    return state.selectExpr(
        "key.run_id", "date_from_unix_date(int(key.day)) AS log_day"
    )


def filter_ended_days(
    run_days: DataFrame, production_runs: DataFrame, delivered_until: datetime
) -> DataFrame:
    """Return the ``run_days`` whose day or run ended at or before ``delivered_until``.

    ``delivered_until`` is the plant-local time up to which all frames have been delivered.
    For unknown or ongoing runs, only the end of the day is considered.
    """
    days_with_run_end = run_days.join(
        production_runs.select("run_id", "op_end"), "run_id", "left"
    )
    last_frame_ts = least("op_end", at_second("log_day", lit(DAY_S - 1)))
    return days_with_run_end.filter(
        last_frame_ts <= typed_literal(str(delivered_until), "timestamp_ntz")
    ).select(run_days.columns)
