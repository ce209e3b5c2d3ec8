"""Tests for token files: parity with the tokenizers library, Parquet layout and partial reads."""

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sojourn.llm import queries
from sojourn.llm.tables import get_tokenizer_path
from sojourn.llm.token_files import TokenFolder, TokenLayout, WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_document_texts, prose
from tests.support import assert_rows, collect_rows

SMALL_LAYOUT = TokenLayout(
    text_bytes_per_file=150_000,
    row_group_bytes=20_000,
    page_bytes=2_000,
    rows_per_page=8,
)


@pytest.fixture(scope="module")
def tokenizer():
    return get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 100) for _ in range(400)),
        prose(rng, 20_000),
    ]
    return [
        (None, "no id"),
        *((7 * i - 50, text) for i, text in enumerate(texts)),
        *[(2**60, "twice")] * 2,
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer, rows):
    docs_df = documents(spark, random.Random(1).sample(rows, len(rows)))
    return TokenFolder.write(
        docs_df, str(tmp_path_factory.mktemp("corpus")), tokenizer, 50_256, SMALL_LAYOUT
    )


def encode_documents(tokenizer, rows, eos_id):
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    ids = [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]


def test_stored_tokens_match_reference_checksums(spark, given_plant, tokenizer):
    expected = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in encode_documents(
            tokenizer, read_document_texts(given_plant), 0
        )
    ]
    assert_rows(queries.stored_tokens(spark, given_plant), expected)


def test_documents_are_stored_contiguously_in_id_order(folder, tokenizer, rows):
    assert_rows(folder.documents(), encode_documents(tokenizer, rows, 50_256))
    files = sorted(Path(folder.path, "tokens").glob("*.parquet"))
    assert len(files) > 2
    assert [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == [row[0] for row in rows]


def test_files_have_configured_encodings_row_groups_and_page_indexes(folder):
    metadata = pq.read_metadata(min(Path(folder.path, "tokens").glob("*.parquet")))
    doc_id_column, *_, ids_column = (
        metadata.row_group(0).column(i) for i in range(metadata.num_columns)
    )
    assert metadata.num_row_groups > 1
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and "RLE_DICTIONARY" in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_reads_use_predicate_pushdown_and_column_pruning(folder):
    plan = (
        folder.documents()
        .filter("doc_id = 13")
        .drop("ids")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,13)" in plan and "ids" not in plan


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (30_001, 140_000), (500, 500), (10**12, 10**13)]
)
def test_span_returns_requested_token_range(folder, tokenizer, rows, start, stop):
    stream = [
        token_id
        for *_, ids in encode_documents(tokenizer, rows, 50_256)
        for token_id in ids
    ]
    chunks = sorted(collect_rows(folder.span(start, stop).drop("doc_id")))
    assert [token_id for _, ids in chunks for token_id in ids] == stream[start:stop]


def test_empty_input_writes_empty_folder_and_overwrite_raises(
    spark, tmp_path, tokenizer
):
    assert_rows(
        TokenFolder.write(
            documents(spark, []), str(tmp_path), tokenizer, 0
        ).documents(),
        [],
    )
    with pytest.raises(AnalysisException):
        TokenFolder.write(documents(spark, [(1, "a")]), str(tmp_path), tokenizer, 0)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_word_encoder_matches_reference_tokenizer(name):
    rng = random.Random(2)
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    parts = [
        *"  \n\n\t\r\x1c\x85  　.,'aZé1<",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "😀",
        "...",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(20_000)]
    encoder = WordEncoder(hf_tokenizer.to_str())
    for batch in (texts[:10_000], texts[10_000:]):
        actual = [
            ids
            for chunk in encoder.encode(pa.array(batch))
            for ids in chunk.to_pylist()
        ]
        assert actual == [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
