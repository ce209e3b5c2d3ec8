"""SentencePiece encoding and decoding of a corpus.

Each shard hash-partitions its distinct words by an ``owner`` key and emits one request per owner.
``piece_lattice`` segments each word once per owner, and the shards assemble their texts' ids from the
responses. Neither texts nor word occurrences are shuffled.
"""

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    from_json,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from sojourn.llm.arrays import (
    binary_array,
    flatten_bytes,
    hash_spans,
    list_array,
    list_sums,
    mix64,
    sizes_to_offsets,
    run_offsets,
    iter_text_slices,
)
from sojourn.llm.piece_lattice import segment_words
from sojourn.llm.piece_model import SPACE_MARK, PieceModel
from sojourn.llm.shards import SHARD_BYTES, SHARDS_PER_BUCKET, Shards
from sojourn.llm.word_split import TOKEN_IDS_TYPE, SplitTexts
from sojourn.scratch import bucketed, estimate_partition_count

# Shards that share one pool of owners. This bounds the skew on any owner, even for the most frequent word.
SHARDS_PER_POOL = 512
OWNERS_PER_POOL = 256

# Edges take far more space than their words, so the lattice stage uses more tasks than other shuffles.
_TASKS_PER_PARTITION = 3


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    shard_bytes: int = SHARD_BYTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``text``, the piece ``ids`` and any ``keep`` columns.

    The ids match those of the SentencePiece library. Null text is returned as empty, and empty text has no ids.
    Texts and words are never truncated. Rows are encoded independently, so null ids and duplicate rows pass
    through. Other columns are ignored regardless of their names. Empty input returns no rows.
    """
    spark = docs.sparkSession
    shards = Shards.of(docs.select("doc_id", "text", *keep), shard_bytes=shard_bytes)
    shard_count = shards.sharding.shards
    codec = _WordExchangeCodec(
        spark.sparkContext.broadcast(model.content),
        ~model.joined_bytes().ravel(),
        pools=shard_count // SHARDS_PER_POOL + 1,
        id_type=np.min_scalar_type(len(model.surfaces)),
        merged_id=None if model.byte_ids else model.unknown_id,
    )

    num_tasks = min(
        _TASKS_PER_PARTITION
        * estimate_partition_count(spark, shard_count, SHARDS_PER_BUCKET),
        4 * shard_count,
    )
    shard_requests = shards.map(codec.ask, "shard long, owner long, words string")
    requests = bucketed(
        shard_requests.repartition(num_tasks, "owner"), "owner", buckets=num_tasks
    )
    words = requests.selectExpr(
        "owner AS owner", f"explode(split(words, '{SPACE_MARK}')) AS word"
    ).distinct()
    responses = (
        requests.toDF(*requests.columns)
        .groupBy("owner")
        .cogroup(segment_words(words, model).groupBy("owner"))
        .applyInArrow(
            lambda group, segmented: codec.answer(group, segmented),
            "shard long, owner long, ids binary",
        )
    )
    extra_cols = [stored_name for stored_name, _ in shards.names[2:]]
    schema = [
        *StructType.fromDDL("doc_id long, text string, ids array<int>"),
        *shards.table.select(extra_cols).schema,
    ]
    return shards.map_with(
        responses, codec.assemble, StructType(schema), *extra_cols
    ).toDF("doc_id", "text", "ids", *keep)


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ``ids`` to text using only built-in Spark functions.

    Control pieces are dropped. Byte pieces that aren't valid UTF-8, null ids and out-of-vocabulary ids decode
    to U+FFFD. A null array returns null. As in SentencePiece, U+2581 decodes to a space.
    """
    # A byte piece may not be valid UTF-8 on its own, so look pieces up as bytes and validate only the joined text.
    surfaces_json = json.dumps(
        [base64.b64encode(piece).decode() for piece in model.surfaces]
    )
    surfaces = from_json(lit(surfaces_json), "array<binary>")
    pieces = transform(ids, lambda piece_id: get(surfaces, piece_id)).cast(
        "array<string>"
    )
    text = make_valid_utf8(array_join(pieces, "", "\ufffd"))
    return regexp_replace(text, r"\A ", "") if model.adds_space else text


@dataclass(frozen=True)
class _WordExchangeCodec:
    """Serializes and parses the word requests and id responses exchanged with the lattice stage.

    Words in a request are delimited by ``SPACE_MARK``, which never appears in normalised text. In a response,
    each word's ids are terminated by a sentinel: the maximum value of ``id_type``, which no piece uses.

    Attributes:
        content: the broadcast bytes of the model file.
        separate: for each pair of bytes, whether no piece spans it.
        merged_id: the id whose consecutive runs SentencePiece collapses to one, if the model has no byte fallback.
    """

    content: Broadcast
    separate: np.ndarray
    pools: int
    id_type: np.dtype
    merged_id: int | None

    def ask(self, shard: pa.Table) -> pa.Table:
        words = self._split(shard).words
        owners, order = _sort_by_owner(words)
        offsets = run_offsets(owners)
        pool = int(mix64(shard["shard"].to_numpy()[:1].view(np.uint64))[0]) % self.pools
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(offsets) - 1),
                "owner": pool * OWNERS_PER_POOL + owners[offsets[:-1]],
                "words": pc.binary_join(
                    list_array(words.take(order), offsets), SPACE_MARK
                ),
            }
        )

    def answer(self, requests: pa.Table, segmented: pa.Table) -> pa.Table:
        requested_words = pc.split_pattern(
            requests["words"].combine_chunks(), SPACE_MARK
        )
        words = segmented["word"].combine_chunks()
        ids = segmented["ids"].cast(TOKEN_IDS_TYPE).combine_chunks()
        word_ids = ids.take(pc.index_in(requested_words.values, words))
        offsets = word_ids.offsets.to_numpy()
        payload = np.insert(
            word_ids.values.to_numpy().astype(self.id_type),
            offsets[1:],
            np.iinfo(self.id_type).max,
        )
        byte_offsets = (offsets + np.arange(len(offsets)))[
            requested_words.offsets.to_numpy()
        ] * self.id_type.itemsize
        return requests.select(["shard", "owner"]).append_column(
            "ids", binary_array(payload.view(np.uint8), byte_offsets)
        )

    def assemble(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        texts = self._split(shard)
        payload = flatten_bytes(responses.sort_by("owner")["ids"])[0].view(self.id_type)
        is_sentinel = payload == np.iinfo(self.id_type).max
        sizes = np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1
        word_ids = list_array(
            payload[~is_sentinel].astype(np.int32), sizes_to_offsets(sizes)
        )
        ids = texts.assemble(word_ids.take(np.argsort(_sort_by_owner(texts.words)[1])))
        if self.merged_id is not None:
            ids = pa.chunked_array(
                [_collapse_id_runs(self.merged_id, chunk) for chunk in ids.chunks],
                TOKEN_IDS_TYPE,
            )
        return shard.drop_columns(["shard", "row_id"]).append_column("ids", ids)

    def _split(self, shard: pa.Table) -> SplitTexts:
        return SplitTexts.of(self._normalised(shard["text"]), self._cuts)

    def _normalised(self, texts: pa.ChunkedArray) -> Iterator[pa.Array]:
        normalise = SentencePieceProcessor(model_proto=self.content.value).normalize
        for batch in iter_text_slices(texts):
            yield pa.array(
                [
                    normalise(text).replace(SPACE_MARK, " ")
                    for text in batch.to_pylist()
                ],
                pa.string(),
            )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self.separate.take(np.roll(data, 1).astype(np.uint16) << 8 | data)


def _sort_by_owner(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash ``words`` to owners within a pool, and return the sorted owners and the sort indices."""
    data, offsets = flatten_bytes(words)
    owners = (
        hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(OWNERS_PER_POOL)
    ).view(np.int64)
    order = np.argsort(owners, kind="stable")
    return owners[order], order


def _collapse_id_runs(merged_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = np.append((ids != merged_id) | (np.roll(ids, 1) != merged_id), True)
    keep_mask[offsets] = True
    return list_array(
        ids[keep_mask[:-1]], sizes_to_offsets(list_sums(keep_mask[:-1], offsets))
    )
