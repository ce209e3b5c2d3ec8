"""Mixing sources to target weights, on a low-discrepancy schedule.

The mix is a row of *slots*, each of which holds one block of equally many tokens from one source. Slot
``i`` takes the point ``i / φ`` modulo 1, for the golden ratio ``φ``, and goes to the source whose stretch of
the cumulative weights holds that point. Those points fall as evenly as points can, so every stretch of the
mix has the target proportions to within a few blocks, where random draws would drift. The points are rounded
to a lattice with one point per slot, which makes the totals exact as well.

Each source's documents are shuffled, once for every epoch that its target calls for, laid end to end and
cut into blocks. A source's n-th slot then joins its n-th block. Only ids and sizes are shuffled, and both
numberings run in bounded pieces, so one source may hold most of the corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    length,
    lit,
    map_from_entries,
    nullif,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.llm.shards import SHARD_BYTES, Shards, shard_of
from sojourn.operators.scaling import with_balanced_blocks, with_running_sums
from sojourn.scratch import new_scratch_path, scratch_scope, written

MIX_POSITION = "mix_position"
WORD = r"[^\x20\x09-\x0D]+"

# A source's shuffled order is cut into 2 ** ORDER_BITS pieces that are summed up separately.
ORDER_BITS = 12
_SLOTS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """The shape of a mix.

    Attributes:
        share: its size as a multiple of that of all documents together.
        max_epochs: how often a document may be used.
        block_size: the tokens in a slot. Only the last block of each source may have fewer.
        seed: which shuffle of the documents to use.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 2_048
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """The number of runs of characters between ASCII white space; 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("long")


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """``source``, ``source_size`` and the ``target`` that the mix takes of it.

    The mix is shared out by ``weight``. A target stops at ``max_epochs`` times its source's size, and the
    excess is shared again until no target is above. Null is a source like any other. A source without a
    positive weight gets nothing, and repeated weights add up.

    Args:
        sizes: ``source`` and ``size`` of every document, in tokens of any kind. Null is 0.
        weights: ``source`` and ``weight``.
    """
    amounts = sizes.selectExpr("source", "size", "0D AS weight").unionByName(
        weights.selectExpr("source", "0L AS size", "double(weight) AS weight").filter(
            "weight > 0"
        )
    )
    sources = written(
        amounts.groupBy("source").agg(
            *[expr(f"sum(zeroifnull({c})) {c}") for c in ("size", "weight")]
        )
    )
    cap = col("size") * float(mix.max_epochs)
    weight = col("weight")

    # The tokens per unit of weight only ever rise, until no further source is full.
    level = 0.0
    while True:
        is_full = (weight > 0) & (cap <= weight * level)
        left = F.sum("size") * float(mix.share) - zeroifnull(F.sum(when(is_full, cap)))
        raised = sources.agg(try_divide(left, F.sum(when(~is_full, weight)))).first()[0]
        if raised is None or raised <= level:
            break
        level = raised
    return sources.select(
        "source",
        col("size").alias("source_size"),
        least(cap, weight * level).alias("target"),
    )


def build_mix_schedule(
    sizes: DataFrame,
    targets: DataFrame,
    mix: MixConfig = MixConfig(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """The mix, as a row for each stretch of a document in a slot.

    Every source gives exactly its target, rounded to a whole token, so one of its documents may be used
    only in part. Documents of size 0 aren't used. Repeated rows and rows with a null id count as separate
    documents. The result depends on ``seed`` and the rows, not on their order or on any setting. An empty
    table gives no rows.

    Args:
        sizes: ``doc_id``, ``source`` and ``size`` of every document.
        targets: the ``source_targets`` of those.
        keep: further columns of ``sizes`` for the result, such as a key that tells repeated rows apart.

    Returns:
        ``slot``, ``position`` in the slot, ``source``, ``doc_id``, ``epoch``, and the stretch's ``start``
        in the document and ``length``, all counted from 0.
    """
    quotas = _compute_quotas(targets, mix.block_size)
    sizes = sizes.select(
        "doc_id", "source", "size", struct("doc_id", *keep).alias("kept")
    )
    placed = _build_document_spans(sizes, quotas, mix).join(
        _assign_slots(quotas).hint("shuffle_hash"), ["first_point", "rank"]
    )
    kept = [col("kept")[name].alias(name) for name in keep]
    return placed.select(
        "slot", "position", "source", "doc_id", "epoch", "start", "length", *kept
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    mix: MixConfig = MixConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The documents as a ``schedule`` by ``word_count`` uses them, once per epoch, with their ``mix_position``.

    That is the place of a use's first word in the mix, and sorting by it gives the order of the mix. Texts are
    never shuffled here, so sort them or their tokens when they are finally written.

    All columns are kept, whatever their names; only an earlier ``mix_position`` is replaced. A document that is
    used in part ends after those words, however long it was, and ``n_chars``, if there is such a column, follows
    that. Null and empty texts have no words and aren't used. Every row is a document of its own, even if it is
    repeated or its id is null. An empty table gives no rows. See ``source_targets`` for the ``weights``.
    """
    shards = Shards.of(docs.drop(MIX_POSITION), shard_bytes=shard_bytes)
    path = new_scratch_path(docs.sparkSession, "uses")
    with scratch_scope(docs.sparkSession):
        size = word_count("text").alias("size")
        sizes = written(
            shards.table.select("row_id", "doc_id", shards.column("source"), size)
        )
        stretches = build_mix_schedule(
            sizes,
            compute_source_targets(sizes, weights, mix),
            mix,
            keep=("row_id", "size"),
        )
        uses = written(_group_uses_by_shard(stretches, mix), path)

    rows = shards.table.join(uses.hint("shuffle_hash"), "shard").select(
        "*", inline(col("uses")[col("row_id")])
    )
    after_words = split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    rows = rows.withColumn(
        "cut",
        when(isnotnull("words"), array_join(F.slice(after_words, 1, "words"), "")),
    )
    changed = {"text": col("cut"), "n_chars": length("cut")}
    columns = [
        coalesce(changed.get(name, lit(None)), stored).alias(name)
        for stored, name in shards.names
    ]
    return rows.select(*columns, MIX_POSITION)


def find_golden_ratio_stride(slots: int) -> int:
    """The step near ``slots / φ`` with which ``i * step % slots`` visits every point most evenly.

    That is the one without a common divisor whose continued fraction has the smallest terms.
    """

    def unevenness(step: int) -> int:
        total, larger = 0, slots
        while step:
            total, larger, step = total + larger // step, step, larger % step
        return total

    golden = (math.isqrt(5 * slots**2) - slots) // 2
    near = sorted(
        range(max(golden - 64, 1), golden + 65), key=lambda step: abs(step - golden)
    )
    return min((step for step in near if math.gcd(step, slots) == 1), key=unevenness)


def _group_uses_by_shard(stretches: DataFrame, mix: MixConfig) -> DataFrame:
    """Per ``shard`` a map from row ids to their ``uses``: the position, and the ``words`` if those aren't all."""
    position = F.min(col("slot") * mix.block_size + col("position")).alias(MIX_POSITION)
    words = nullif(F.sum("length"), F.max("size")).cast("int").alias("words")
    return (
        stretches.select("*", shard_of("row_id"))
        .repartition("shard")
        .groupBy("shard", "row_id", "epoch")
        .agg(struct(position, words).alias("use"))
        .groupBy("shard", "row_id")
        .agg(collect_list("use").alias("uses"))
        .groupBy("shard")
        .agg(map_from_entries(collect_list(struct("row_id", "uses"))).alias("uses"))
    )


def _compute_quotas(targets: DataFrame, block_size: int) -> DataFrame:
    """``tokens`` and ``blocks`` of each source. Its ``first_point``, the blocks before it, also names it."""
    quotas = targets.selectExpr("source", "bigint(round(target)) AS tokens").filter(
        "tokens > 0"
    )
    quotas = with_balanced_blocks(
        quotas.withColumn("blocks", expr(f"(tokens - 1) div {block_size} + 1")),
        ["source"],
    )
    summed = with_running_sums(quotas, [], ["source"], end_point=col("blocks"))
    return written(
        summed.selectExpr(
            "source", "tokens", "end_point - blocks AS first_point", "end_point"
        )
    )


def _assign_slots(quotas: DataFrame) -> DataFrame:
    """Every ``slot``, the ``first_point`` of its source, and its ``rank`` among that source's slots."""
    slots, sources = quotas.selectExpr("zeroifnull(max(end_point))", "count(*)").first()
    points = quotas.sparkSession.range(slots).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(19)) * {find_golden_ratio_stride(slots or 1)} % {slots or 1}) AS point",
    )
    # Cells turn the search for a point's stretch into an equi-join.
    width = slots // max(sources, 4_096) + 1
    cells = quotas.selectExpr(
        "*",
        f"explode(sequence(first_point div {width}, (end_point - 1) div {width})) cell",
    )
    owned = points.withColumn("cell", expr(f"point div {width}")).join(
        cells.hint("shuffle_hash"), "cell"
    )
    owned = owned.filter("first_point <= point AND point < end_point")
    pieces = owned.selectExpr(
        "slot", "first_point", f"slot div {_SLOTS_PER_CHUNK} AS block"
    )
    ranked = with_running_sums(pieces, ["first_point"], ["slot"], number=lit(1))
    return ranked.selectExpr("slot", "first_point", "number - 1 AS rank")


def _build_document_spans(
    sizes: DataFrame, quotas: DataFrame, mix: MixConfig
) -> DataFrame:
    """The stretches of documents in each source's blocks. A block's ``rank`` is its place in the source."""
    shuffled = (
        sizes.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(mix.max_epochs - 1))))
        .withColumn("order", xxhash64(lit(mix.seed), "epoch", "doc_id"))
        .withColumn(
            "piece",
            struct(
                "source", "epoch", shiftright("order", 64 - ORDER_BITS).alias("part")
            ),
        )
    )
    earlier = (
        Window.partitionBy("piece.source")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = shuffled.groupBy("piece").agg(F.sum("size").alias("size"))
    pieces = pieces.select(
        "piece", zeroifnull(F.sum("size").over(earlier)).alias("before")
    )
    needed = pieces.join(
        quotas.hint("shuffle_hash"), expr("piece.source <=> source AND before < tokens")
    )

    in_order = Window.partitionBy("piece").orderBy("order", "doc_id", "size", "kept")
    inside = in_order.rowsBetween(Window.unboundedPreceding, 0)
    block = mix.block_size
    return (
        shuffled.join(needed.drop("source").hint("shuffle_hash"), "piece")
        .withColumn("begin", col("before") + F.sum("size").over(inside) - col("size"))
        .filter("begin < tokens")
        .withColumn("end", expr("least(begin + size, tokens)"))
        .withColumn(
            "rank", expr(f"explode(sequence(begin div {block}, (end - 1) div {block}))")
        )
        .withColumn("first", expr(f"greatest(begin, rank * {block})"))
        .withColumns(
            {
                "position": expr(f"first - rank * {block}"),
                "start": expr("first - begin"),
                "length": expr(f"least(end, (rank + 1) * {block}) - first"),
            }
        )
    )
