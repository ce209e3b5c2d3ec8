"""One-second frames of all logged signals, for analyses beyond the rules.

A fleet logs thousands of distinct signals, but a given day has only about a dozen. Signals beyond the nine
standard ones are therefore processed in long format, so they add cost only where they occur.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    inline,
    lead,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    row_number,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from sojourn.functions.names import column_names
from sojourn.functions.times import DAY_S, at_second, effective_second
from sojourn.operators.alignment import (
    FLOOD_LINES,
    STANDARD_ALIGNMENT,
    UNIT_DAY_KEY,
    Alignment,
    align_runs,
    build_grids_from_sensor_days,
    compute_run_windows,
    summarize_sensor_days,
    with_signal_columns,
)
from sojourn.operators.samples import SENSOR_DAY_KEY, is_on_day, with_typed_values
from sojourn.operators.scaling import prepare_lookup, spread_by_size
from sojourn.operators.timeline import RUN_DAY_KEY, to_frames
from sojourn.scratch import checkpointed
from sojourn.signals import SIGNALS, STATE_SIGNALS

# Frames are built in blocks of this many seconds, which limits a row to 5 KB per signal.
BLOCK_S = 600

# When several of a sensor's lines take effect in the same second, keep the last in this sort order.
_LINE_ORDER = ("ts", "seq", "num_value", "state_value")


def build_wide_frames(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    signals: Sequence[str] = SIGNALS,
    alignment: Alignment = STANDARD_ALIGNMENT,
) -> DataFrame:
    """Return one row per run and second with a column for each of ``signals``, named by ``column_names``.

    All days share one schema, so ``present`` lists the columns that were logged on each row's
    day. The remaining signal columns are null.
    """
    tags, columns = with_signal_columns(tags, signals)
    timeline = align_runs(readings, tags, runs, alignment, list(columns.values()))
    return to_frames(timeline).select(
        "run_id", "code", "log_day", "ts", *columns.values(), "present"
    )


def build_full_frames(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    alignment: Alignment = STANDARD_ALIGNMENT,
    separator: str | None = None,
) -> DataFrame:
    """Build wide frames of the nine standard signals plus ``others``, a map of all other signals logged that day.

    The query plan is independent of the number of signals. Use ``expand_signal_columns`` to flatten the map.
    If ``separator`` is set, ``present`` is a delimited string, which is cheaper than concatenating per row later.
    """

    def build_span(second: Column, change_index: Column) -> Column:
        offset = second - col("changes")[0]
        return struct(
            second.alias("second"),
            coalesce(get("changes", change_index + 1) - 1, "last_second").alias(
                "last_second"
            ),
            *[col(signal)[offset].alias(signal) for signal in SIGNALS],
            transform_values("others", lambda _, values: values[offset]).alias(
                "others"
            ),
        )

    blocks = _build_signal_blocks(
        build_signal_spans(readings, tags, runs, alignment), readings.count()
    )
    if separator is not None:
        blocks = blocks.withColumn("present", array_join("present", separator))
    # Lambdas don't get Spark codegen, so build a row only where a sample takes effect and then repeat it.
    timeline = blocks.select(
        *RUN_DAY_KEY, "code", "present", inline(transform("changes", build_span))
    )
    return to_frames(timeline).select(
        "run_id", "code", "log_day", "ts", *SIGNALS, "present", "others"
    )


def expand_signal_columns(frames: DataFrame) -> DataFrame:
    """Expand ``others`` into a column per signal, for a subset of ``build_full_frames`` output such as one run."""
    signals = sorted(
        row.key
        for row in frames.select(explode("others")).select("key").distinct().collect()
    )
    columns = column_names(signals, frames.columns)
    return frames.select(
        "*", *[col("others")[name].alias(columns[name]) for name in signals]
    ).drop("others")


def build_signal_spans(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    alignment: Alignment = STANDARD_ALIGNMENT,
) -> DataFrame:
    """Return the aligned values of every signal per run and day, with one row per span between samples.

    A span has ``signal_name``, ``second`` and ``last_second``, and ``num_value`` or ``state_value``.
    A signal's spans cover each second of the run's day exactly once.

    A lightweight first pass finds each day's time range and source tags. Lines then shuffle once, by sensor and day.
    """
    sensors = checkpointed(summarize_sensor_days(readings))
    line_count, max_lines = sensors.agg(
        zeroifnull(F.sum("lines")), zeroifnull(F.max("lines"))
    ).first()
    source_tags = (
        sensors.join(tags, "tag_id")
        .groupBy(*UNIT_DAY_KEY, "signal_name")
        .agg(F.max("tag_id").alias("tag_id"))
    )
    lines = readings.filter(is_on_day()).select(
        *SENSOR_DAY_KEY, "ts", "seq", "raw_value"
    )
    if max_lines > FLOOD_LINES:
        lines = _downsample_skewed_days(
            lines, sensors.filter(col("lines") > FLOOD_LINES), source_tags
        )

    def partition_by_sensor(df: DataFrame) -> DataFrame:
        return spread_by_size(df, line_count, *SENSOR_DAY_KEY)

    joined = partition_by_sensor(lines).join(
        partition_by_sensor(source_tags).hint("shuffle_hash"), list(SENSOR_DAY_KEY)
    )
    samples = with_typed_values(joined).withColumn("second", effective_second("ts"))
    window_spec = Window.partitionBy("tag_id", *UNIT_DAY_KEY, "signal_name").orderBy(
        *_LINE_ORDER
    )
    is_state = col("signal_name").isin(*STATE_SIGNALS)
    samples = samples.withColumns(
        {
            "until": lead("second", default=DAY_S).over(window_spec) - 1,
            "unsampled_until": when(
                row_number().over(window_spec) == 1, col("second") - 1
            ),
            "leading_number": when(~is_state & lit(alignment.zero_fill), 0.0),
            "leading_state": when(is_state & lit(alignment.zero_fill), "0"),
        }
    )
    spans = samples.selectExpr(
        *SENSOR_DAY_KEY,
        "signal_name",
        "stack(2, second, until, num_value, state_value, 0L, unsampled_until, leading_number, leading_state) "
        "AS (first_second, until, num_value, state_value)",
    )
    windows = compute_run_windows(
        runs, build_grids_from_sensor_days(sensors, tags), alignment.until_latest
    )
    windows = windows.join(sensors, list(UNIT_DAY_KEY)).select(
        "run_id", *SENSOR_DAY_KEY, "window_start", "window_end"
    )
    return (
        spans.filter("until >= first_second")
        .join(partition_by_sensor(windows).hint("shuffle_hash"), list(SENSOR_DAY_KEY))
        .selectExpr(
            "run_id",
            *UNIT_DAY_KEY,
            "signal_name",
            "greatest(first_second, window_start) AS second",
            "least(until, window_end) AS last_second",
            "num_value",
            "state_value",
        )
        .filter("second <= last_second")
    )


def _downsample_skewed_days(
    lines: DataFrame, skewed_days: DataFrame, source_tags: DataFrame
) -> DataFrame:
    """Keep only each source tag's latest line per second on skewed sensor days. Other days are unchanged."""
    join_keys = list(SENSOR_DAY_KEY)
    latest_per_second = (
        with_typed_values(
            lines.join(
                prepare_lookup(source_tags.join(skewed_days, join_keys, "left_semi")),
                join_keys,
            )
        )
        .groupBy(*join_keys, "signal_name", effective_second("ts"))
        .agg(F.max(struct(*_LINE_ORDER, "raw_value")).alias("latest"))
        .select(*join_keys, "latest.ts", "latest.seq", "latest.raw_value")
    )
    return lines.join(
        prepare_lookup(skewed_days.select(join_keys)), join_keys, "left_anti"
    ).unionByName(latest_per_second)


def _build_signal_blocks(spans: DataFrame, row_count: int) -> DataFrame:
    """Return one row per run and time block, with each signal as an array of per-second values.

    Only spans are aggregated, so the cost of pivoting the signals scales with the number of samples.
    ``changes`` lists the seconds at which any span starts. ``row_count`` is used to size the partitions.
    """

    def expand_spans(series: Column, field: str) -> Column:
        return flatten(
            transform(
                series,
                lambda span: array_repeat(
                    span[field], (span.last_second - span.second + 1).cast("int")
                ),
            )
        )

    block_key = [*RUN_DAY_KEY, "code", "block"]
    block_spans = spans.selectExpr(
        "*",
        f"explode(sequence(second div {BLOCK_S}, last_second div {BLOCK_S})) AS block",
    )
    block_spans = block_spans.withColumns(
        {
            "second": expr(f"greatest(second, block * {BLOCK_S})"),
            "last_second": expr(f"least(last_second, (block + 1) * {BLOCK_S} - 1)"),
        }
    )
    sorted_spans = sort_array(
        collect_list(struct("second", "last_second", "num_value", "state_value"))
    )
    by_signal = (
        spread_by_size(block_spans, row_count, *block_key)
        .groupBy(*block_key, "signal_name")
        .agg(sorted_spans.alias("stretches"))
    )

    signal_entry = when(
        col("signal_name").isNotNull(), struct("signal_name", "stretches")
    )
    blocks = by_signal.groupBy(block_key).agg(
        expr(
            "sort_array(array_distinct(flatten(collect_list(stretches.second)))) AS changes"
        ),
        expr("max(element_at(stretches, -1).last_second) AS last_second"),
        map_from_entries(sort_array(collect_list(signal_entry))).alias("tracks"),
    )
    standard_signals = [
        expand_spans(
            col("tracks")[signal],
            "state_value" if signal in STATE_SIGNALS else "num_value",
        ).alias(signal)
        for signal in SIGNALS
    ]
    other_signals = map_filter("tracks", lambda name, _: ~name.isin(*SIGNALS))
    return blocks.select(
        *block_key,
        "changes",
        "last_second",
        *standard_signals,
        F.filter(map_keys("tracks"), lambda name: name.isin(*SIGNALS)).alias("present"),
        transform_values(
            other_signals, lambda _, series: expand_spans(series, "num_value")
        ).alias("others"),
    )
