"""Store token IDs as Parquet list columns, with a layout optimized for selective reads.

A token folder holds two tables. ``tokens`` has one row per document, sorted by ``doc_id`` across its
files: ``doc_id``, ``part``, ``offset`` within the part, ``n_tokens`` and the list ``ids``. ``parts``
has one row per file with its offset in the global token stream, which avoids a sequential indexing pass.

Token IDs are dictionary-encoded, and the other, mostly increasing columns are delta-encoded. Row groups and
pages are kept small and every column has a page index. Lookups by document or position therefore skip nearly
all pages, and queries that only need lengths and positions never read the token IDs.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length, zeroifnull
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from sojourn.llm.arrays import (
    binary_array,
    build_byte_lookup,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from sojourn.llm.word_split import TOKEN_IDS_TYPE, SplitTexts
from sojourn.operators.scaling import choose_join_strategy

_TOKENS_SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"

# Each task clears its cache of encoded words once it exceeds this many entries.
MAX_CACHED_WORDS = 750_000
_BYTES_PER_LOOKUP = 4 * 1024 * 1024
_BYTES_PER_CALL = 32 * 1024

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class TokenLayout:
    """Size and encoding settings for the Parquet token files.

    Attributes:
        text_bytes_per_file: approximate amount of input text per file.
        row_group_bytes, page_bytes, rows_per_page: soft upper limits, since documents are never split.
        dictionary: whether to dictionary-encode token IDs. If false, they are also delta-encoded.
    """

    text_bytes_per_file: int = 64 * 1024 * 1024
    row_group_bytes: int = 8 * 1024 * 1024
    page_bytes: int = 256 * 1024
    rows_per_page: int = 64
    dictionary: bool = True

    def writer_options(self) -> dict[str, object]:
        """Return the Spark Parquet writer options for this layout. Delta encoding requires format v2."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.rows_per_page,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.rows_per_page,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
        }


@dataclass(frozen=True)
class TokenFolder:
    """A tokenized corpus stored at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        layout: TokenLayout = TokenLayout(),
    ) -> "TokenFolder":
        """Tokenize each document, append ``end_id`` and write the token IDs. Fail if the output already exists.

        ``tokenizer_path`` is a local JSON file in the ``tokenizers`` format. No special tokens are added,
        and nothing is truncated. Null text is treated as empty and produces only ``end_id``. Duplicate rows
        are kept. Rows are sorted by ``doc_id`` (nulls first), then by text. Other columns are ignored,
        regardless of their names. Empty input produces a folder with no documents.
        """
        spark = docs.sparkSession
        tokenizer_json = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Avoid oversubscription: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = WordEncoder(tokenizer_json.value)
            next_offset = 0
            partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
            for batch in batches:
                doc_ids = batch["doc_id"]
                for chunk in encoder.encode(batch["text"]):
                    ids = _append_end_id(chunk, end_id)
                    chunk_doc_ids = doc_ids[: len(chunk)]
                    doc_ids = doc_ids[len(chunk) :]
                    offsets = next_offset + ids.offsets.to_numpy().astype(np.int64)
                    next_offset = offsets[-1]
                    index_columns = {
                        "doc_id": chunk_doc_ids,
                        "part": pa.repeat(partition_id, len(chunk_doc_ids)),
                        "offset": offsets[:-1],
                    }
                    yield pa.record_batch(
                        {**index_columns, "n_tokens": np.diff(offsets), "ids": ids}
                    )

        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        )
        total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        partitioned = texts.repartitionByRange(
            total_bytes // layout.text_bytes_per_file + 1, "doc_id"
        )
        tokens = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            tokenize_partition, _TOKENS_SCHEMA
        )
        tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

        folder = cls(spark, path)
        folder._write_parts()
        return folder

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` and column pruning are pushed down to the Parquet scan.
        """
        return self._placed(self._tokens())

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` per document.

        Matching documents are located from the small index columns first, so only their ``ids`` pages are read.
        """
        parts = self._parts().filter(
            f"part_start < {stop:d} AND part_start + part_tokens > {start:d}"
        )
        start_sql = f"greatest(start, {start:d})"
        end_sql = f"least(start + n_tokens, {stop:d})"
        overlapping_docs = self._placed(
            _filter_to_range(self._tokens(), parts, "part")
        ).filter(f"{start_sql} < {end_sql}")
        return _filter_to_range(
            overlapping_docs, overlapping_docs, "doc_id"
        ).selectExpr(
            "doc_id",
            f"{start_sql} AS start",
            f"slice(ids, int({start_sql} - start + 1), int({end_sql} - {start_sql})) AS ids",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.path}/parts")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        part_starts = self._parts().select("part", "part_start")
        joined = tokens.join(
            part_starts.hint(choose_join_strategy(part_starts)), "part"
        )
        return joined.selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "ids"
        )

    def _write_parts(self) -> None:
        """Write ``parts`` last, as the completion marker. The unpartitioned window sees only one row per file."""
        totals = (
            self._tokens().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
        totals.withColumn("part_start", start).write.parquet(f"{self.path}/parts")


class WordEncoder:
    """A ``tokenizers`` wrapper that caches encodings per word when doing so can't change the token IDs.

    Caching is safe for plain byte-level tokenizers, whose first step is to split text with the GPT-2 regex.
    All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._splits = _is_plain_byte_level(self._tokenizer) and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
        self._opens_word = ~build_byte_lookup(
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

        # A byte-level vocabulary represents each byte as one character.
        vocab_tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(vocab_token or "") for vocab_token in vocab_tokens), np.int64
        )
        for token in added_tokens:
            self._token_bytes[self._tokenizer.token_to_id(token.content)] = len(
                token.content.encode()
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of ``texts`` in consecutive chunks."""
        for chunk in iter_text_slices(texts, _BYTES_PER_LOOKUP):
            split = SplitTexts.of(iter_text_slices(chunk), self._cuts)
            yield from split.assemble(self._lookup(split.words)).chunks
            pa.default_memory_pool().release_unused()

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark split points: before the last space or newline of a run, and between a letter and a period or comma."""
        if not self._splits:
            return np.zeros(len(data), bool)
        after_letter = np.roll(build_byte_lookup(ascii_letters.encode()).take(data), 1)
        return self._ends_gap(data) | build_byte_lookup(b".,").take(data) & after_letter

    def _ends_gap(self, data: np.ndarray) -> np.ndarray:
        return build_byte_lookup(b" \n").take(data) & np.roll(
            self._opens_word.take(data), -1
        )

    def _lookup(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > MAX_CACHED_WORDS or not self._splits:
            self._words, self._ids = pa.array([], pa.string()), pa.array(
                [], TOKEN_IDS_TYPE
            )
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_words, iter_text_slices(new_words, _BYTES_PER_CALL)),
            ]
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk, since per-call overhead exceeds the cost of encoding a word. Words are concatenated
        where the tokenizer would split them at the same boundaries, then the IDs are regrouped by byte length.
        """
        if not self._splits:
            return self._encode_texts(words)
        data, offsets = flatten_bytes(words)
        can_concat = self._ends_gap(data)[offsets[1:-1]] & (np.diff(offsets[1:]) > 1)
        texts = binary_array(
            data, np.delete(offsets, 1 + np.flatnonzero(can_concat))
        ).cast(pa.string())
        ids = self._encode_texts(texts).values.to_numpy()
        return list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def _filter_to_range(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to the range of ``column`` in ``reference_df``, keeping nulls. Literal bounds allow pushdown."""
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(min_value, max_value) | isnull(column))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and required_config.items() <= pre_tokenizer_config.items()
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _append_end_id(id_lists: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(
        offsets + np.arange(len(offsets), dtype=np.int32), ids
    )
