"""Deadband compression: keep a sample only if it differs from the last kept value by more than a tolerance.

Each decision depends on the previous one, so a normal sensor-day is processed as a single fold in the
JVM. An oversized sensor-day is split into blocks instead, with the same result:

1. For each block, list the few candidates for its first kept sample, given any incoming value, along
   with the last kept value that each candidate leads to.
2. Scan the candidate lists in order to select each block's first kept sample, its *anchor*.
3. Fold each block independently, starting from its anchor.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from sojourn.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    midnight,
)
from sojourn.operators.alignment import FLOOD_LINES
from sojourn.operators.samples import SENSOR_DAY_KEY, get_numeric_samples
from sojourn.operators.scaling import (
    choose_join_strategy,
    prepare_lookup,
    repartition_by_keys,
)
from sojourn.scratch import checkpointed

BLOCK_S = 600

_MASK_BITS = 63
_BLOCK_KEY = [*SENSOR_DAY_KEY, "block"]
_BLOCK_SCHEMA = "code string, log_day date, tag_id string, block long"


def apply_deadband(
    readings: DataFrame, tags: DataFrame, tolerance: float = 0.55
) -> DataFrame:
    """Return the rows of ``get_numeric_samples`` needed to keep forward-filled values within ``tolerance``.

    The first and last sample of each sensor-day are always kept, as is every transition to or from null.
    """
    join_keys = list(SENSOR_DAY_KEY)
    skewed_keys = checkpointed(
        readings.groupBy(join_keys).count().where(col("count") > FLOOD_LINES)
    )
    if skewed_keys.isEmpty():
        return _compress_blocks(_build_daily_blocks(readings, tags), tolerance)
    skewed_keys = skewed_keys.hint(choose_join_strategy(skewed_keys))
    daily_blocks = _build_daily_blocks(
        readings.join(skewed_keys, join_keys, "left_anti"), tags
    )
    anchored_blocks = _build_anchored_blocks(
        get_numeric_samples(readings.join(skewed_keys, join_keys, "left_semi"), tags),
        tolerance,
    )
    return _compress_blocks(daily_blocks, tolerance).union(
        _compress_blocks(anchored_blocks, tolerance)
    )


def find_candidate_anchors(
    values: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a block's candidate anchors and of the last kept sample for each candidate.

    The first sample outside a deadband is always a new running minimum or maximum. Once the running range
    exceeds the deadband width, no later sample can be the anchor. Nulls must be encoded as infinity.
    """
    running_min = np.minimum.accumulate(values)
    running_max = np.maximum.accumulate(values)
    is_new_extreme = (values[1:] < running_min[:-1]) | (values[1:] > running_max[:-1])
    # The deadband is 2 * tolerance wide. Use 3 * tolerance to allow for rounding error.
    candidates = np.flatnonzero(
        np.append(
            True,
            is_new_extreme
            & _is_within_tolerance(running_min[:-1], running_max[:-1], 3 * tolerance),
        )
    )

    successors = _find_next_outside_deadband(values, tolerance)
    last_kept = np.where(successors < len(values), successors, np.arange(len(values)))
    for _ in range(len(values).bit_length()):
        last_kept = last_kept[last_kept]
    return candidates, last_kept[candidates]


def _find_next_outside_deadband(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Return the index of the next sample outside each sample's deadband, or ``len(values)`` if there is none.

    The search is vectorised over a min/max sparse table, skipping in-band ranges that halve in length each step.
    """
    sparse_table = [(1, values, values)]
    while 2 * sparse_table[-1][0] <= len(values):
        width, mins, maxs = sparse_table[-1]
        next_level = np.minimum(mins[:-width], mins[width:]), np.maximum(
            maxs[:-width], maxs[width:]
        )
        sparse_table.append((2 * width, *next_level))

    next_indices = np.arange(1, len(values) + 1)
    for width, mins, maxs in reversed(sparse_table):
        clamped_indices = np.minimum(next_indices, len(mins) - 1)
        in_deadband = _is_within_tolerance(
            values, mins[clamped_indices], tolerance
        ) & _is_within_tolerance(values, maxs[clamped_indices], tolerance)
        next_indices += width * (in_deadband & (next_indices == clamped_indices))
    return next_indices


def _is_within_tolerance(
    reference: np.ndarray | float, values: np.ndarray, tolerance: float
) -> np.ndarray:
    with np.errstate(invalid="ignore", over="ignore"):
        return (reference == values) | (np.abs(values - reference) <= tolerance)


def _build_daily_blocks(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return samples with one block per sensor-day. Tag lookup, cleaning and compression share one shuffle."""
    return get_numeric_samples(readings, tags, whole_days=True).selectExpr(
        "*", "part AS block", "true AS ends_day"
    )


def _build_anchored_blocks(samples: DataFrame, tolerance: float) -> DataFrame:
    """Return samples from each anchor onward, partitioned by block. ``ends_day`` flags a day's last sample."""

    def list_candidates(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at").fillna({"num_value": np.inf})
        values = block["num_value"].to_numpy()
        candidate_indices, last_kept_indices = find_candidate_anchors(values, tolerance)
        return block.iloc[candidate_indices].assign(
            held_at_end=values[last_kept_indices], last_at=block["at"].max()
        )

    def select_anchors(candidates: pd.DataFrame) -> pd.DataFrame:
        last_kept_value = np.nan
        last_at = candidates["last_at"].max()
        anchors = []
        for key, block_candidates in candidates.sort_values("at").groupby(_BLOCK_KEY):
            outside_deadband = block_candidates[
                ~_is_within_tolerance(
                    last_kept_value, block_candidates["num_value"].to_numpy(), tolerance
                )
            ]
            if len(outside_deadband):
                last_kept_value = outside_deadband["held_at_end"].iloc[0]
            anchors.append(
                (*key, min(outside_deadband["at"], default=last_at), last_at)
            )
        return pd.DataFrame(anchors, columns=[*_BLOCK_KEY, "anchor", "last_at"])

    blocks = checkpointed(
        samples.withColumn("at", micros_between(midnight("log_day"), "ts")).withColumn(
            "block", floor_div("at", BLOCK_S * MICROS_PER_SECOND)
        )
    )
    anchors = (
        blocks.select(*_BLOCK_KEY, "at", "num_value")
        .groupBy(_BLOCK_KEY)
        .applyInPandas(
            list_candidates,
            f"{_BLOCK_SCHEMA}, at long, num_value double, held_at_end double, last_at long",
        )
        .groupBy(*SENSOR_DAY_KEY)
        .applyInPandas(select_anchors, f"{_BLOCK_SCHEMA}, anchor long, last_at long")
    )
    anchored_samples = blocks.join(prepare_lookup(anchors), _BLOCK_KEY).where(
        "at >= anchor"
    )
    return repartition_by_keys(
        anchored_samples.selectExpr("*", "at = last_at AS ends_day"), *_BLOCK_KEY
    )


def _compress_blocks(samples: DataFrame, tolerance: float) -> DataFrame:
    """Apply the deadband to each block, always keeping its first sample, and its last if ``ends_day`` is set."""
    blocks = samples.groupBy(_BLOCK_KEY).agg(
        sort_array(collect_list(struct("ts", "num_value"))).alias("samples"),
        bool_or("ends_day"),
    )
    blocks_with_masks = blocks.toDF(*_BLOCK_KEY, "samples", "ends_day").withColumns(
        {
            "masks": _build_keep_mask(col("samples"), tolerance),
            "last": expr("IF(ends_day, size(samples) - 1, -1)"),
        }
    )
    return (
        blocks_with_masks.selectExpr(
            "code", "tag_id", "masks", "last", "posexplode(samples) AS (place, sample)"
        )
        .where(
            f"getbit(masks[int(place div {_MASK_BITS})], place % {_MASK_BITS}) = 1 OR place = last"
        )
        .select("code", "tag_id", "sample.*")
    )


def _build_keep_mask(samples: Column, tolerance: float) -> Column:
    """Build bitmasks with a bit set for each kept sample. This avoids copying an array per sample in the fold."""

    def make_state(last_kept_value: Column, keep_bits: Column) -> Column:
        return struct(last_kept_value.alias("held"), keep_bits.alias("marks"))

    def process_sample(acc: Column, sample: Column) -> Column:
        value = sample.num_value
        shifted_bits = shiftrightunsigned(acc.marks, 1)
        in_deadband = value.eqNullSafe(acc.held) | (
            F.abs(value - acc.held) <= tolerance
        )
        state_if_kept = make_state(value, shifted_bits.bitwiseOR(1 << _MASK_BITS - 1))
        return when(in_deadband, make_state(acc.held, shifted_bits)).otherwise(
            state_if_kept
        )

    def process_chunk(acc: Column, start: Column) -> Column:
        def append_mask(chunk_state: Column) -> Column:
            unused_bits = greatest(start + _MASK_BITS - 1 - size(samples), lit(0))
            mask = call_function("shiftright", chunk_state.marks, unused_bits)
            return make_state(chunk_state.held, concat(acc.marks, array(mask)))

        initial_chunk_state = make_state(acc.held, lit(0).cast("long"))
        return aggregate(
            F.slice(samples, start, _MASK_BITS),
            initial_chunk_state,
            process_sample,
            append_mask,
        )

    # No value is within tolerance of NaN, so the first sample is always kept.
    initial_state = make_state(lit(float("nan")), array().cast("array<long>"))
    return aggregate(
        sequence(lit(1), size(samples), lit(_MASK_BITS)), initial_state, process_chunk
    ).marks
