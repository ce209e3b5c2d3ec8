"""Stateful condition tracking over a stream of one-second frames.

Frames must arrive in time order within each run and day. Micro-batch boundaries may fall anywhere, and runs may
lag each other by any amount. Open intervals are also written and are extended by later batches, so the table
always matches the batch result over the frames received so far.

Open intervals are kept in Spark's state store, keyed by run and day. There is no watermark, because a single
frame with a bad timestamp would advance it for all runs. Instead, a closing marker evicts the state for a
run's day (see ``closing``). Frames are never dropped: one that arrives after its day's marker starts from empty
state, like the first frame of a day.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, reverse
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sojourn.functions.times import (
    DAY_S,
    MICROS_PER_SECOND,
    epoch_second,
    floor_div,
    from_epoch_second,
)
from sojourn.operators.classify import rule_id_of_flag
from sojourn.operators.hunting import (
    JUMP_THRESHOLD,
    LEVEL_SIGNAL,
    LOOKBACK_MINUTES,
    SEGMENT_GAP_S,
    lookback_micros,
)
from sojourn.operators.timeline import to_timeline
from sojourn.rules import Rule, get_threshold_rules
from sojourn.signals import REQUIRED_SIGNALS, are_present
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import Layout
from sojourn.streaming.feeds import CLOSES_DAY, Progress

SEGMENTS = Layout(
    "run_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, hit_count bigint",
    ("run_id", "start_time"),
    "run_id",
)

# Number of rule flags bit-packed into each integer column for transfer to Python.
FLAGS_PER_WORD = 31

# Maps a series' new time-ordered rows and optional previous state to output rows and optional new state.
StateUpdateFn = Callable[[pd.DataFrame, tuple | None], tuple[list[tuple], tuple | None]]


def track_thresholds(
    frames: DataFrame, rules: Sequence[Rule], intervals: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Detect intervals for the threshold rules in ``rules`` and upsert them into an ``INTERVALS`` table."""
    rules = get_threshold_rules(rules)
    flag_words = _build_flag_words(rules)
    flag_columns = list(flag_words)
    word_indices, bit_offsets = np.divmod(np.arange(len(rules)), FLAGS_PER_WORD)

    def extend_intervals(
        pdf: pd.DataFrame, state: tuple | None
    ) -> tuple[list[tuple], tuple | None]:
        seconds = pdf["second"].to_numpy()
        prev_open_starts = dict(zip(*state or ()))
        open_starts = {}
        updates = []
        packed = pdf[flag_columns].to_numpy(np.int32)
        change_indices = np.flatnonzero(
            np.append(True, (packed[1:] != packed[:-1]).any(axis=1))
        )
        flags = (packed[change_indices][:, word_indices] >> bit_offsets & 1).astype(
            bool
        )
        change_indices = np.append(change_indices, len(seconds))
        for flag_no in np.flatnonzero(flags.any(axis=0)).tolist():
            is_active = flags[:, flag_no]
            edges = change_indices[np.diff(is_active, prepend=False, append=False)]
            starts, ends = (
                seconds[edges[::2]].tolist(),
                seconds[edges[1::2] - 1].tolist(),
            )
            if is_active[0] and flag_no in prev_open_starts:
                starts[0] = prev_open_starts[flag_no]
            if is_active[-1]:
                open_starts[flag_no] = starts[-1]
            updates += [(start, end, flag_no) for start, end in zip(starts, ends)]
        return updates, (
            (list(open_starts), list(open_starts.values())) if open_starts else None
        )

    changes = _per_series(
        frames,
        REQUIRED_SIGNALS,
        [word.alias(name) for name, word in flag_words.items()],
        extend_intervals,
        output="flag_no int",
        state="open_flags array<int>, open_since array<long>",
    )
    changes = changes.select(
        "*", rule_id_of_flag(rules), lit("updated").alias("outcome")
    )
    return progress.start(changes, intervals.apply, output_mode="update")


class HuntingHistory(NamedTuple):
    """Per-series state that the hunting detector keeps between micro-batches.

    Attributes:
        origin: the first epoch second of the series.
        seconds, levels: the change points that can still fall within a future lookback window.
        segment: first hit time, last hit time and hit count of the latest segment of finalised hits, if any.
        newest: the start time of the latest emitted segment.
    """

    origin: int
    seconds: list[int]
    levels: list[float]
    segment: list[int]
    newest: int | None

    @classmethod
    def starting_at(cls, second: int) -> "HuntingHistory":
        """Return the initial state for a series that starts at ``second``."""
        return cls(int(second), [], [], [], None)

    def advanced(
        self, seconds: np.ndarray, levels: np.ndarray, lookback_s: float, jump: float
    ) -> tuple[list[tuple], "HuntingHistory"]:
        """Process new rows and return the new or changed segments along with the updated state.

        A change point's result is final once two more points follow it. Until then it may be a hit only
        because the series ends before the warm-up period does, so it is re-evaluated with the next rows.
        A segment retracted as a result is returned with a hit count of zero.
        """
        times = np.append(self.seconds, seconds).astype(int)
        values = np.append(self.levels, levels)
        is_change_point = np.append(True, values[1:] != values[:-1])
        times = times[is_change_point]
        values = values[is_change_point]

        midpoints = np.append((times[:-1] + times[1:]) / 2, np.inf)
        indices = np.arange(max(len(self.seconds) - 2, 0), len(times) - 1)
        window_starts = np.searchsorted(midpoints, times[indices + 1] - lookback_s)
        window_min = np.fmin.reduceat(
            values, np.column_stack([window_starts, indices]).ravel()
        )[::2]
        is_eligible = (window_starts < indices) & (
            midpoints[indices + 1] >= self.origin + lookback_s
        )
        hit_indices = indices[
            is_eligible & (np.abs(values[indices] - window_min) > jump)
        ]

        finalised_segment = self.segment
        updates = [tuple(finalised_segment)] if finalised_segment else []
        for hit_index, second in zip(hit_indices, times[hit_indices].tolist()):
            if updates and second - updates[-1][1] <= SEGMENT_GAP_S:
                updates[-1] = (updates[-1][0], second, updates[-1][2] + 1)
            else:
                updates.append((second, second, 1))
            if hit_index < len(times) - 2:
                finalised_segment = list(updates[-1])

        latest_start = updates[-1][0] if updates else None
        if self.newest not in (None, *(start for start, _, _ in updates)):
            updates.append((self.newest, self.newest, 0))
        tail = slice(min(window_starts[-1], indices[-1]) if len(indices) else 0, None)
        history = HuntingHistory(
            self.origin,
            times[tail].tolist(),
            values[tail].tolist(),
            finalised_segment,
            latest_start,
        )
        return updates, history


def track_hunting(
    frames: DataFrame,
    segments: KeyedTable,
    progress: Progress,
    lookback_minutes: float = LOOKBACK_MINUTES,
    jump: float = JUMP_THRESHOLD,
) -> StreamingQuery:
    """Detect hunting segments (see ``sojourn.operators.hunting``) and maintain them in a ``SEGMENTS`` table."""
    lookback_s = lookback_micros(lookback_minutes) / MICROS_PER_SECOND

    def extend_segments(
        pdf: pd.DataFrame, state: tuple | None
    ) -> tuple[list[tuple], tuple]:
        seconds = pdf["second"].to_numpy()
        levels = pdf[LEVEL_SIGNAL].to_numpy()
        history = (
            HuntingHistory(*state) if state else HuntingHistory.starting_at(seconds[0])
        )
        updates, history = history.advanced(seconds, levels, lookback_s, jump)
        return updates, tuple(history)

    changes = _per_series(
        frames,
        [LEVEL_SIGNAL],
        [col(LEVEL_SIGNAL)],
        extend_segments,
        output="hit_count long",
        state="origin long, seconds array<long>, levels array<double>, segment array<long>, newest long",
    )
    changes = changes.selectExpr(
        "*", "IF(hit_count = 0, 'deleted', 'updated') AS outcome"
    )
    return progress.start(changes, segments.apply, output_mode="update")


def _build_flag_words(rules: Sequence[Rule]) -> dict[str, Column]:
    """Build named bitmask columns with one bit per rule, starting at the lowest bit of the first column."""
    bit_exprs = [
        f"IF({rule.predicate}, {1 << index % FLAGS_PER_WORD}, 0)"
        for index, rule in enumerate(rules)
    ]
    return {
        f"flags_{offset}": expr(" | ".join(bit_exprs[offset : offset + FLAGS_PER_WORD]))
        for offset in range(0, len(bit_exprs), FLAGS_PER_WORD)
    }


def _per_series(
    frames: DataFrame,
    required: Sequence[str],
    inputs: Sequence[Column],
    step: StateUpdateFn,
    output: str,
    state: str,
) -> DataFrame:
    """Apply ``step`` per run and day to frames with the ``required`` signals, keeping state until a closing marker.

    Each row returned by ``step`` holds the first and last epoch second, followed by the ``output`` fields.
    """
    schema = StructType.fromDDL(
        f"run_id long, first_second long, last_second long, {output}"
    )
    columns = schema.fieldNames()

    def update_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(pdfs, ignore_index=True)
        new_frames = pdf[~pdf[CLOSES_DAY]].sort_values("second")
        updates, new_state = (
            step(new_frames, group_state.getOption) if len(new_frames) else ([], None)
        )
        if new_state and not pdf[CLOSES_DAY].any():
            group_state.update(new_state)
        else:
            group_state.remove()
        if updates:
            yield pd.DataFrame([(key[0], *row) for row in updates], columns=columns)

    is_marker = (
        expr(f"{CLOSES_DAY} IS TRUE") if CLOSES_DAY in frames.columns else lit(False)
    )
    return (
        to_timeline(frames)
        .where(is_marker | are_present(*required))
        # Copy the array so that it is decoded from Parquet once, rather than once per signal lookup.
        .withColumn("present", reverse("present"))
        .select(
            "run_id",
            epoch_second("ts").alias("second"),
            is_marker.alias(CLOSES_DAY),
            *inputs,
        )
        .withColumn("day", floor_div("second", DAY_S))
        .groupBy("run_id", "day")
        .applyInPandasWithState(
            update_group, schema, state, "update", GroupStateTimeout.NoTimeout
        )
        .withColumn("start_time", from_epoch_second("first_second"))
        .withColumn("end_time", from_epoch_second("last_second"))
    )
