"""Bidirectional as-of join on the nearest timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    sequence,
    struct,
)

from sojourn.operators.alignment import UNIT_DAY_KEY


def join_nearest(
    probes: DataFrame, points: DataFrame, join_keys: Sequence[str] = UNIT_DAY_KEY
) -> DataFrame:
    """Join each sample in ``probes`` to the nearest sample in ``points``, added as the struct ``match``.

    Ties are broken by earliest timestamp, then highest ``tag_id``. There is no distance limit, so
    ``match`` is null only if the key has no points. ``join_keys`` must include the day.

    Both sides are unioned and sorted within hourly buckets, which avoids a pairwise join and spreads a hot
    key over several tasks. The nearest point before and after each bucket is replicated into it.
    """
    hour = F.hour("ts").alias("hour")
    payload_columns = [
        name for name in points.columns if name not in (*join_keys, "ts", "tag_id")
    ]
    candidates = points.select(
        *join_keys, hour, struct("ts", "tag_id", *payload_columns).alias("point")
    )
    events = (
        candidates.unionByName(_replicate_boundary_points(candidates, join_keys))
        .select("*", "point.ts")
        .unionByName(probes.select("*", hour), allowMissingColumns=True)
    )

    def get_last_point(time_order: Column) -> Column:
        fill_window = (
            Window.partitionBy(*join_keys, "hour")
            .orderBy(time_order, asc_nulls_last("point.tag_id"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return last("point", ignorenulls=True).over(fill_window)

    nearest_match_sql = "IF(earlier IS NULL OR later.ts - ts < ts - earlier.ts, later, earlier) AS match"
    return (
        events.withColumns(
            {"earlier": get_last_point(asc("ts")), "later": get_last_point(desc("ts"))}
        )
        .filter("point IS NULL")
        .select(*probes.columns, expr(nearest_match_sql))
    )


def _replicate_boundary_points(
    candidates: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replicate each hour's first point backward and last point forward, through the nearest non-empty hours."""
    hour_window = Window.partitionBy(*join_keys).orderBy("home")
    negated_ts_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - point.ts"
    return (
        candidates.groupBy(*join_keys, col("hour").alias("home"))
        .agg(
            expr(
                f"max_by(point, struct({negated_ts_sql}, point.tag_id)) AS first_point"
            ),
            F.max("point").alias("last_point"),
        )
        .withColumn(
            "hours",
            sequence(
                lag("home", 1, 0).over(hour_window),
                lead("home", 1, 23).over(hour_window),
            ),
        )
        .withColumn("hour", explode("hours"))
        .filter("hour != home")
        .select(
            *join_keys,
            "hour",
            expr("IF(hour < home, first_point, last_point) AS point"),
        )
    )
