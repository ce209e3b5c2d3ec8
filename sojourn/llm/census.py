"""Distributed duplicate detection that shuffles only a few bytes per fingerprint.

Implements the protocol of Sanders, Schlag and Müller ("Communication efficient algorithms for fundamental
big data problems", 2013). Fingerprints are range-partitioned across owners. Each shard sends every owner
the fingerprints in its range, sorted and Golomb-coded, and receives a bitmap of the duplicates followed by
their counts. Document ids are never shuffled, and each shard pre-aggregates its fingerprints, so a hot key
cannot overload its owner.

The number of owners grows with the corpus, so direct messages would eventually shrink to one fingerprint each.
Each shard therefore limits its fan-out to keep messages large. When it has fewer receivers than there are owners,
the receivers act as *relays*: each merges the lists from many shards for one coarse range, repartitions them
across the receivers of the next *hop*, and forwards the replies back. Two hops are enough for 100 TB.

Fingerprints are truncated before the shuffle. Collisions can therefore cause overcounting but never
undercounting, and equal fingerprints always get the same count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sojourn.llm import golomb
from sojourn.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_sums,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from sojourn.llm.shards import Shards
from sojourn.scratch import estimate_partition_count, get_shuffle_partitions

# Target load per owner or relay. Even a small corpus uses several owners, for parallelism.
FINGERPRINTS_PER_OWNER = 1_000_000
LEAST_OWNERS = 64
OWNERS_PER_TASK = 16

# At this message length or above, the address and size fields add less than a byte per fingerprint.
FINGERPRINTS_PER_MESSAGE = 64

# Truncation causes about one false-positive duplicate per 2 ** SPARE_BITS fingerprints.
SPARE_BITS = 10

# With multiple hops, a message's sender (``shard``) and receiver (``owner``) may be relays.
_COUNTS_SCHEMA = "duplicates binary, counts binary"
_MESSAGE_SCHEMA = f"shard long, owner long, {golomb.SCHEMA}, {_COUNTS_SCHEMA}"
_REPLY_SCHEMA = f"shard long, owner long, size long, {_COUNTS_SCHEMA}"

# Takes all the fingerprints that a shard sent, in any order, and returns the corpus-wide count of each.
CountLookup = Callable[[np.ndarray], np.ndarray]


def map_with_global_counts(
    shards: Shards,
    estimated_count: int,
    fingerprint_fn: Callable[[pa.Table], np.ndarray],
    map_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count fingerprints across all shards, then apply ``map_fn`` to each shard and its count lookup.

    Args:
        estimated_count: the approximate total number of fingerprints. Used only to size the exchange.
        fingerprint_fn: returns a shard's uniformly distributed uint64 fingerprints, including duplicates.
        schema: the output schema of ``map_fn``.
    """
    spark = shards.table.sparkSession
    first_hop, *remaining_hops = plan_hops(
        estimated_count,
        shards.sharding.shards,
        min(get_shuffle_partitions(spark), LEAST_OWNERS),
    )
    num_partitions = min(
        estimate_partition_count(spark, first_hop.owners, OWNERS_PER_TASK),
        first_hop.owners,
    )
    messages = shards.map(
        lambda shard: first_hop.send(shard["shard"][0].as_py(), fingerprint_fn(shard)),
        _MESSAGE_SCHEMA,
    )
    replies = _route_messages(messages, remaining_hops, num_partitions)
    return shards.map_with(
        replies,
        lambda shard, shard_replies: map_fn(
            shard, partial(first_hop.receive, shard_replies)
        ),
        schema,
    )


@dataclass(frozen=True)
class Hop:
    """One routing stage. A fingerprint's top ``owner_bits`` select its owner, which receives the next ``sent_bits``.

    Every sender and receiver has an ``owner_bits``-wide address; a shard's address is a hash of its id. A hop
    copies the fingerprint's next ``fan_bits`` into the same bits of the address, leaving the last ``later_bits``
    to subsequent hops. Each hop therefore has as many receivers as there are owners, with balanced load.
    """

    owner_bits: int
    sent_bits: int
    fan_bits: int
    later_bits: int

    @property
    def owners(self) -> int:
        """The number of receivers."""
        return 1 << self.owner_bits

    def send(self, shard: int, fingerprints: np.ndarray) -> pa.Table:
        """Build a shard's outgoing messages for the first hop."""
        address = int(mix64(np.array([shard], np.uint64))[0]) % self.owners
        return self._messages(
            shard,
            address,
            *np.unique(self._shortened(fingerprints), return_counts=True),
        )

    def receive(self, replies: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Decode ``replies`` into a global count for each of the ``fingerprints`` that a shard sent."""
        _, inverse = np.unique(self._shortened(fingerprints), return_inverse=True)
        return _unpack_counts(replies.sort_by("owner"))[inverse]

    def relay(self, messages: pa.Table) -> pa.Table:
        """Merge one relay's messages from the previous hop and repartition them for this hop."""
        address = messages["owner"][0].as_py()
        values, inverse = np.unique(golomb.decode(messages), return_inverse=True)
        return self._messages(
            address, address, values, np.bincount(inverse, _unpack_counts(messages))
        )

    def _messages(
        self, sender: int, address: int, values: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        payload_bits = self.later_bits + self.sent_bits
        offsets = run_offsets(values >> payload_bits)
        masked_address = address & ~((1 << self.fan_bits) - 1 << self.later_bits)
        receivers = (
            masked_address | values[offsets[:-1]] >> payload_bits << self.later_bits
        )
        encoded = golomb.encode(
            values & ((1 << payload_bits) - 1), offsets
        ) | _pack_counts(counts, np.diff(offsets))
        return pa.table(
            {"shard": np.full(len(receivers), sender), "owner": receivers} | encoded
        )

    def _shortened(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> np.uint64(64 - self.owner_bits - self.sent_bits)).view(
            np.int64
        )


def plan_hops(
    estimated_count: int, num_shards: int, min_owners: int = LEAST_OWNERS
) -> list[Hop]:
    """Plan the fewest hops that keep messages large, given ``estimated_count`` fingerprints across all shards."""
    owner_bits = (
        max(min_owners, -(-estimated_count // FINGERPRINTS_PER_OWNER)) - 1
    ).bit_length()
    sent_bits = min(
        (estimated_count >> owner_bits).bit_length() + SPARE_BITS,
        golomb.VALUE_BITS - owner_bits,
    )
    hops = []
    later_bits = owner_bits
    count_per_sender = estimated_count // num_shards
    while later_bits or not hops:
        fan_bits = min(
            max(count_per_sender // FINGERPRINTS_PER_MESSAGE, LEAST_OWNERS).bit_length()
            - 1,
            later_bits,
        )
        later_bits = later_bits - fan_bits
        count_per_sender = estimated_count >> owner_bits
        hops.append(Hop(owner_bits, sent_bits, fan_bits, later_bits))
    return hops


def _route_messages(
    messages: DataFrame, remaining_hops: list[Hop], num_partitions: int
) -> DataFrame:
    """Route ``messages`` through the remaining hops and return the replies.

    Relays read the same shuffle output twice: once to forward the messages and once to build the replies.
    """
    received = messages.repartition(num_partitions, "owner")
    if not remaining_hops:
        return received.groupBy("owner").applyInArrow(_build_owner_reply, _REPLY_SCHEMA)
    hop = remaining_hops[0]
    forwarded = received.groupBy("owner").applyInArrow(
        lambda group: hop.relay(group), _MESSAGE_SCHEMA
    )
    answers = _route_messages(
        forwarded, remaining_hops[1:], num_partitions
    ).repartition(num_partitions, "shard")
    return (
        received.groupBy("owner")
        .cogroup(answers.groupBy("shard"))
        .applyInArrow(_build_relay_reply, _REPLY_SCHEMA)
    )


def _build_owner_reply(messages: pa.Table) -> pa.Table:
    _, inverse = np.unique(golomb.decode(messages), return_inverse=True)
    return _build_reply(
        messages, np.bincount(inverse, _unpack_counts(messages))[inverse]
    )


def _build_relay_reply(messages: pa.Table, answers: pa.Table) -> pa.Table:
    _, inverse = np.unique(golomb.decode(messages), return_inverse=True)
    return _build_reply(messages, _unpack_counts(answers.sort_by("owner"))[inverse])


def _build_reply(messages: pa.Table, totals: np.ndarray) -> pa.Table:
    header = {name: messages[name] for name in ("shard", "owner", "size")}
    return pa.table(header | _pack_counts(totals, messages["size"].to_numpy()))


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Encode each list of counts as a bitmap marking counts above one, plus only those counts as uint32."""
    is_duplicate = counts > 1
    bitmap_offsets = sizes_to_offsets((sizes + 7) // 8)
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    bits[concat_ranges(8 * bitmap_offsets[:-1], sizes)] = is_duplicate
    duplicate_counts = np.minimum(counts[is_duplicate], 2**32 - 1).astype("<u4")
    count_offsets = 4 * sizes_to_offsets(
        list_sums(is_duplicate, sizes_to_offsets(sizes))
    )
    return {
        "duplicates": binary_array(np.packbits(bits), bitmap_offsets),
        "counts": binary_array(duplicate_counts.view(np.uint8), count_offsets),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    bitmaps, offsets = flatten_bytes(packed["duplicates"])
    is_duplicate = np.unpackbits(bitmaps).view(bool)[
        concat_ranges(8 * offsets[:-1], packed["size"].to_numpy())
    ]
    counts = np.ones(len(is_duplicate), np.uint32)
    counts[is_duplicate] = flatten_bytes(packed["counts"])[0].view("<u4")
    return counts
