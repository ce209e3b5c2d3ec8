"""Align irregularly sampled signals into one timeline per production run.

Each signal is forward-filled within its day with no staleness limit, including from samples taken before
the run. The one-second grid is never materialized: the timeline has a row only where a sample takes effect.

The first pass aggregates a few columns of the readings to one row per sensor and day, which determines each
day's time range and each signal's source tag. The second pass shuffles the log lines by unit and day.
Alignment and classification share that one shuffle, whether or not the runs can be broadcast. Days that the
first pass marks as oversized (``flooded``), due to high-frequency logging or duplicate lines, are first
downsampled to one line per signal and second, so that data skew cannot overload a task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from sojourn.functions.literals import typed_literal, lookup_value
from sojourn.functions.names import column_names
from sojourn.functions.times import DAY_S, at_second, effective_second, second_of_day
from sojourn.functions.values import (
    blank_to_null,
    nan_to_null,
    parse_number,
    recode_valve,
)
from sojourn.operators.runs import join_run_days
from sojourn.operators.samples import SENSOR_DAY_KEY, is_on_day
from sojourn.operators.scaling import choose_join_strategy, spread_by_size
from sojourn.scratch import checkpointed
from sojourn.signals import SIGNALS, STATE_SIGNALS, are_present

UNIT_DAY_KEY = ("code", "log_day")

# A *lane* is a batch of runs from one unit and day that share a pass over its samples. A day with more
# runs than this is split into several lanes, which bounds the output rows per task.
RUNS_PER_LANE = 32
LANE_KEY = ("lane", "log_day")

# Skew threshold: a day is marked ``flooded`` if any of its signals has more log lines than this.
FLOOD_LINES = 2 * DAY_S

# Series key of an aligned timeline. Windows partitioned by these columns need no additional shuffle.
ALIGNED_SERIES_KEY = (*LANE_KEY, "run_id")

# Non-signal columns of a frame or timeline.
_RESERVED_COLUMNS = (
    *ALIGNED_SERIES_KEY,
    "code",
    "plant_no",
    "ts",
    "second",
    "last_second",
    "present",
    "sampled",
)


@dataclass(frozen=True)
class Alignment:
    """Options for handling the start and end of a day.

    Attributes:
        zero_fill: fill a signal with 0 instead of null before its first sample of the day. The zeros
            count as real values and can trigger a low-temperature rule.
        until_latest: extend the day to its last sample instead of truncating it when the first
            sensor stops reporting.
    """

    zero_fill: bool = True
    until_latest: bool = False


STANDARD_ALIGNMENT = Alignment()


def day_grids(
    readings: DataFrame, tags: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Return the alignable time range and source tags for each unit and day with samples of ``tags``.

    Output columns, with times in seconds since midnight:
        grid_start, latest_end: the first and last sample times across all tags.
        grid_end, limiting_tag: the last sample time and id of the tag that stops reporting first.
        tag_count: the number of tags with samples.
        suppliers: the source tag for each of ``signals`` (the highest tag id that logged it), or null.
        present: the sorted names of the ``signals`` that have a source tag.
        most_lines: the maximum line count among the tags of ``signals``.
        line_count: the total line count of those tags.
    """
    return build_grids_from_sensor_days(summarize_sensor_days(readings), tags, signals)


def summarize_sensor_days(readings: DataFrame) -> DataFrame:
    """Return ``first_ts``, ``last_ts`` and the number of ``lines`` for each sensor and day with samples."""
    return (
        readings.filter(is_on_day())
        .groupBy(*SENSOR_DAY_KEY)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("lines"),
        )
    )


def build_grids_from_sensor_days(
    sensor_days: DataFrame, tags: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Build the result of ``day_grids`` from precomputed ``summarize_sensor_days`` output."""
    position = array_position(
        typed_literal(signals, "array<string>"), col("signal_name")
    )
    indexed_sensor_days = sensor_days.join(tags, "tag_id").withColumn(
        "slot", position - 1
    )
    source_tags_sql = ", ".join(
        f"max(IF(slot = {slot}, tag_id, NULL))" for slot in range(len(signals))
    )
    return indexed_sensor_days.groupBy(*UNIT_DAY_KEY).agg(
        count("*").alias("tag_count"),
        second_of_day(F.min("first_ts")).alias("grid_start"),
        second_of_day(F.min("last_ts")).alias("grid_end"),
        second_of_day(F.max("last_ts")).alias("latest_end"),
        expr("min(struct(last_ts, tag_id)).tag_id AS limiting_tag"),
        expr(f"array({source_tags_sql}) AS suppliers"),
        expr("sort_array(collect_set(IF(slot >= 0, signal_name, NULL))) AS present"),
        expr("max(IF(slot >= 0, lines, 0)) AS most_lines"),
        expr("sum(IF(slot >= 0, lines, 0)) AS line_count"),
    )


def compute_run_windows(
    runs: DataFrame, grids: DataFrame, until_latest: bool = False
) -> DataFrame:
    """Intersect each run with its ``day_grids``, returning ``window_start`` and ``window_end`` per run and day."""
    bounds = {
        "window_start": greatest("first_second", "grid_start"),
        "window_end": least(
            "last_second", "latest_end" if until_latest else "grid_end"
        ),
    }
    run_windows = join_run_days(runs, grids).withColumns(bounds)
    return run_windows.filter("window_start <= window_end").drop(
        "first_second", "last_second"
    )


def with_signal_columns(
    tags: DataFrame, signals: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``tags`` with ``signals`` renamed to valid timeline column names, plus the name mapping.

    Other tags get a null name but are retained, because they can still truncate a day.
    """
    column_mapping = column_names(signals, _RESERVED_COLUMNS)
    return (
        tags.withColumn("signal_name", lookup_value("signal_name", column_mapping)),
        column_mapping,
    )


def align_runs(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    alignment: Alignment = STANDARD_ALIGNMENT,
    signals: Sequence[str] = SIGNALS,
    required: Sequence[str] = (),
    sample_times: bool = False,
) -> DataFrame:
    """Build each run's timeline, clipped to the run's bounds and to each day's grid.

    Args:
        readings: log lines, which may be unordered and contain duplicates.
        tags: ``tag_id`` and ``signal_name`` of the tags to use, as returned by ``get_kept_tags``.
        runs: runs as returned by ``get_usable_runs``. Overlapping runs each get their own rows.
        alignment: options for handling the start and end of a day.
        signals: the signals to output as columns. A signal is null on days when it wasn't logged.
        required: days missing any of these signals are dropped.
        sample_times: add a ``sampled`` array with the source sample's time for each of ``signals``, in
            seconds since midnight, or null before the signal's first sample.
    """
    spans = _build_forward_filled_spans(
        readings, tags, runs, signals, required, alignment.until_latest
    )
    return _resolve_signal_columns(
        spans, signals, lit(alignment.zero_fill), *["sampled"] * sample_times
    )


def align_runs_per_alignment(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    alignments: Mapping[str, Alignment],
    required: Sequence[str] = (),
) -> DataFrame:
    """Compute ``align_runs`` for several named alignments at once, labelled by an ``alignment`` column."""
    until_latest = any(alignment.until_latest for alignment in alignments.values())
    alignment_structs = [
        struct(
            lit(name).alias("alignment"),
            lit(alignment.zero_fill).alias("zero_fill"),
            lit(alignment.until_latest).alias("until_latest"),
        )
        for name, alignment in alignments.items()
    ]
    last_second = expr("IF(until_latest, last_second, least(last_second, grid_end))")
    spans = (
        _build_forward_filled_spans(
            readings, tags, runs, SIGNALS, required, until_latest
        )
        .select("*", inline(array(*alignment_structs)))
        .withColumn("last_second", last_second)
        .filter("second <= last_second")
    )
    return _resolve_signal_columns(spans, SIGNALS, col("zero_fill"), "alignment")


def _build_forward_filled_spans(
    readings: DataFrame,
    tags: DataFrame,
    runs: DataFrame,
    signals: Sequence[str],
    required: Sequence[str],
    until_latest: bool,
) -> DataFrame:
    """Return each run's spans between samples, with the ``held_<slot>`` columns from ``_forward_fill_values``."""
    grids = day_grids(readings, tags, signals).filter(are_present(*required))
    run_windows = checkpointed(
        _assign_lanes(compute_run_windows(runs, grids, until_latest))
    )
    join_strategy = choose_join_strategy(run_windows)

    lanes = run_windows.filter("opens_lane")
    filled = _forward_fill_values(
        _partition_lines_by_lane(readings.filter(is_on_day()), lanes, join_strategy),
        signals,
    )
    return (
        filled.join(run_windows.hint(join_strategy), list(LANE_KEY))
        .filter(
            "second <= window_end AND (next_second IS NULL OR next_second > window_start)"
        )
        .withColumns(
            {
                "second": greatest("second", "window_start"),
                "last_second": expr("least(next_second - 1, window_end)"),
            }
        )
    )


def _assign_lanes(run_windows: DataFrame) -> DataFrame:
    """Assign each day's run windows to lanes, setting ``opens_lane`` on the first window in each lane."""
    day_window = Window.partitionBy(*UNIT_DAY_KEY)
    lane_end = F.max("window_end").over(Window.partitionBy(*UNIT_DAY_KEY, "lane"))
    return (
        run_windows.withColumn(
            "turn", row_number().over(day_window.orderBy("window_start", "run_id")) - 1
        )
        .withColumn("lane", _lane_id(expr(f"turn div {RUNS_PER_LANE}")))
        .select(
            *("run_id", "code", *LANE_KEY, "window_start", "window_end"),
            *("plant_no", "present", "suppliers", "grid_end", "line_count"),
            expr(f"turn % {RUNS_PER_LANE} = 0 AS opens_lane"),
            expr(f"most_lines > {FLOOD_LINES} AS flooded"),
            at_second("log_day", lane_end).alias("lane_end"),
        )
    )


def _lane_id(number: Column) -> Column:
    """Build a lane id from its number and unit code, so a line's first lane can be derived without a join."""
    return concat_ws(":", number, "code")


def _partition_lines_by_lane(
    readings: DataFrame, lanes: DataFrame, join_strategy: str
) -> DataFrame:
    """Partition log lines by lane, adding their signal index (``slot``) and a null-slot sentinel row per lane.

    If the lanes can be broadcast, lines are filtered before the shuffle. Otherwise they are shuffled directly
    to their day's first lane and filtered there; only skewed days and additional lanes need a separate join.
    The partition count scales with the line count so that downstream sorts don't spill to disk.
    """
    lines = readings.selectExpr(
        *SENSOR_DAY_KEY, "ts", "seq", "coalesce(raw_value, '') AS text"
    )
    line_count = lanes.agg(zeroifnull(F.sum("line_count"))).first()[0]

    def repartition_with_sentinels(df: DataFrame) -> DataFrame:
        return spread_by_size(
            df.unionByName(lanes.select(*LANE_KEY), allowMissingColumns=True),
            line_count,
            *LANE_KEY,
        )

    if join_strategy == "broadcast":
        return repartition_with_sentinels(
            _prefilter_lines(lines, lanes, join_strategy).drop("tag_id")
        )

    first_lane = _lane_id(lit(0))
    lane_lines = lines.withColumn("lane", first_lane).drop("code")
    prefilter_lanes = lanes.filter(col("flooded") | (col("lane") != first_lane))
    if not prefilter_lanes.isEmpty():
        prefilter_strategy = choose_join_strategy(prefilter_lanes)
        lane_lines = lane_lines.join(
            prefilter_lanes.hint(prefilter_strategy), list(LANE_KEY), "left_anti"
        )
        lane_lines = lane_lines.unionByName(
            _prefilter_lines(lines, prefilter_lanes, prefilter_strategy).drop("slot")
        )
    return _filter_lane_lines(
        repartition_with_sentinels(lane_lines).join(
            lanes.hint(join_strategy), list(LANE_KEY)
        )
    )


def _prefilter_lines(
    lines: DataFrame, lanes: DataFrame, join_strategy: str
) -> DataFrame:
    """Join lines to ``lanes`` and filter them, keeping only the latest per signal and second in skewed lanes."""

    def join_and_filter(lane_subset: DataFrame) -> DataFrame:
        return _filter_lane_lines(
            lines.join(lane_subset.hint(join_strategy), list(UNIT_DAY_KEY))
        )

    skewed_lanes = lanes.filter("flooded")
    if skewed_lanes.isEmpty():
        return join_and_filter(lanes)
    latest_per_second = (
        join_and_filter(skewed_lanes)
        .groupBy(*LANE_KEY, "tag_id", "slot", effective_second("ts"))
        .agg(F.max(struct("ts", "seq", "text")).alias("latest"))
        .select(*LANE_KEY, "tag_id", "slot", "latest.*")
    )
    return join_and_filter(lanes.filter("NOT flooded")).union(latest_per_second)


def _filter_lane_lines(lines: DataFrame) -> DataFrame:
    """Filter lines already joined to a lane to its source tags up to ``lane_end``, retaining sentinel rows."""
    indexed_lines = lines.withColumn(
        "slot", expr("int(array_position(suppliers, tag_id)) - 1")
    )
    filtered_lines = indexed_lines.filter("ts IS NULL OR ts <= lane_end AND slot >= 0")
    return filtered_lines.select(*LANE_KEY, "tag_id", "slot", "ts", "seq", "text")


def _forward_fill_values(lines: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Forward-fill each lane, returning a start-of-day row and one row per second in which a sample takes effect.

    ``held_<slot>`` is null until the signal's first sample. An unparseable sample is represented as NaN
    or an empty string, so that the forward fill doesn't replace it with the previous value.
    """
    samples = lines.withColumns(
        {
            "second": zeroifnull(effective_second("ts")),
            "number": coalesce(parse_number(col("text")), lit(float("nan"))),
            "sample_second": second_of_day("ts"),
        }
    )
    lane_window = Window.partitionBy(*LANE_KEY).orderBy("ts", "seq")
    fill_window = lane_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def forward_fill(column: str, slot: int) -> Column:
        return expr(f"last(IF(slot = {slot}, {column}, NULL), true)").over(fill_window)

    filled_columns = [
        forward_fill("text" if name in STATE_SIGNALS else "number", slot).alias(
            f"held_{slot}"
        )
        for slot, name in enumerate(signals)
    ]
    sample_seconds = array(
        *[forward_fill("sample_second", slot) for slot in range(len(signals))]
    ).alias("sampled")
    next_second = lead("second").over(lane_window).alias("next_second")
    samples = samples.select(
        *LANE_KEY, "second", next_second, sample_seconds, *filled_columns
    )
    return samples.filter("next_second IS DISTINCT FROM second")


def _resolve_signal_columns(
    spans: DataFrame, signals: Sequence[str], zero_fill: Column, *keep: str
) -> DataFrame:
    """Convert the forward-filled ``held_<slot>`` columns to named signal columns."""
    signal_columns = []
    numeric_default = when(zero_fill, 0.0)
    state_default = when(zero_fill, "0")
    for slot, name in enumerate(signals):
        filled_value = col(f"held_{slot}")
        if name == "valve":
            filled_value = recode_valve(filled_value)
        if name in STATE_SIGNALS:
            value = blank_to_null(
                coalesce(filled_value, when(are_present(name), state_default))
            )
        else:
            value = nan_to_null(
                coalesce(filled_value, when(are_present(name), numeric_default))
            )
        signal_columns.append(value.alias(name))
    return spans.select(
        *ALIGNED_SERIES_KEY,
        *keep,
        "code",
        "plant_no",
        "second",
        "last_second",
        *signal_columns,
        "present",
    )
