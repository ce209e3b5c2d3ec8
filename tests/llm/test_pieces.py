"""Tests for SentencePiece encoding against the reference library, and for round-trip decoding."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from sojourn.llm import piece_encoding, queries
from sojourn.llm.piece_encoding import decode_pieces, encode_pieces
from sojourn.llm.piece_lattice import segment_words
from sojourn.llm.piece_model import PieceModel
from sojourn.llm.tables import get_tokenizer_path
from tests.builders import table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_document_texts
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(get_tokenizer_path(queries.PIECE_MODEL))


def make_synthetic_model(scores, is_bpe=False):
    """Build a synthetic model without byte pieces by encoding its protobuf fields directly."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        encode_field(
            1,
            encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", scores[text]),
        )
        for text in scores
    ]
    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    trainer_spec = encode_field(2, bytes([0x18, 1 + is_bpe]))
    return PieceModel.parse(
        unknown_piece
        + b"".join(pieces)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity"))
    )


def encode_with_sentencepiece(model, rows):
    processor = SentencePieceProcessor(model_proto=model.content)
    return [(doc_id, text or "", processor.encode(text or "")) for doc_id, text in rows]


def test_sample_documents_match_sentencepiece_and_round_trip(spark, given_plant, model):
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, _, ids in encode_with_sentencepiece(
            model, read_document_texts(given_plant)
        )
    ]
    assert_rows(queries.piece_ids(spark, given_plant), expected)


def test_edge_case_texts_match_sentencepiece_across_shard_pools(
    spark, model, monkeypatch
):
    monkeypatch.setattr(piece_encoding, "SHARDS_PER_POOL", 3)
    rng = random.Random(0)
    pieces = sorted(model.pieces)
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(150)]
    texts += [
        char * size + suffix
        for char in " -=a.\r"
        for size in range(1, 40, 2)
        for suffix in ("", "x")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 700 + "x",
        "<s> <0x41> </s>",
        "ሴ😀ሴ\n",
        "very long " * 20_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    encoded_df = encode_pieces(documents(spark, rows), model, shard_bytes=40_000)
    decoded_df = encoded_df.withColumn("text", decode_pieces("ids", model))
    assert_rows(decoded_df, encode_with_sentencepiece(model, rows))


def test_lattice_segments_long_strings_without_split_points(spark, model):
    rng = random.Random(2)
    long_words = [
        "".join(rng.choices("etaoin", k=100_000)),
        "a" * 100_001,
        "-" * 20_011,
        "ሴ😀é\x7f" * 2_000,
    ]
    processor = SentencePieceProcessor(model_proto=model.content)
    words_df = table(spark, "word string", [(f" {word}",) for word in long_words])
    assert_rows(
        segment_words(words_df, model),
        [(f" {word}", processor.encode(word)) for word in long_words],
    )


@pytest.mark.parametrize("priorities", [4, 1_000], ids=["tied", "shuffled"])
def test_bpe_matches_sentencepiece_for_arbitrary_merge_priorities(spark, priorities):
    rng, pieces = random.Random(priorities), ["▁", "a", "b", "c"]
    while len(pieces) < 80:
        merged = "".join(rng.choices(pieces[1:], k=2))
        pieces += [merged] * (merged not in pieces and len(merged) < 7)
    # The vocabulary contains "c" only as part of longer pieces.
    model = make_synthetic_model(
        {text: -rng.randrange(priorities) for text in pieces if text != "c"},
        is_bpe=True,
    )
    assert model.is_bpe
    rows = list(
        enumerate(
            "".join(rng.choices([*pieces[1:], "?"], k=rng.choice([3, 200])))
            for _ in range(300)
        )
    )
    assert_rows(
        encode_pieces(documents(spark, rows), model),
        encode_with_sentencepiece(model, rows),
    )


def test_unigram_model_selects_most_probable_segmentation(spark):
    rng = random.Random(1)
    pieces = {
        "▁",
        *"abc",
        *(
            rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 4 + 1))
            for n in range(60)
        ),
    }
    # Multiples of 1/64 sum exactly in floating point, so tied scores also tie in the reference library.
    model = make_synthetic_model(
        {text: -rng.randrange(64, 640) / 64 for text in sorted(pieces)}
    )
    assert not model.is_bpe
    rows = list(
        enumerate(
            [
                *("".join(rng.choices("aabbcc ?", k=40)) for _ in range(200)),
                "??",
                "abc" * 200,
                "",
            ]
        )
    )
    assert_rows(
        encode_pieces(documents(spark, rows), model),
        encode_with_sentencepiece(model, rows),
    )


def test_segmentation_and_decoding_use_no_python_udfs(spark, model):
    segmented_df = segment_words(
        table(spark, "word string", [(" the",), ("",), (None,)]), model
    )
    decoded_df = segmented_df.withColumn("text", decode_pieces("ids", model))
    assert (
        "EvalPython" not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(
        decoded_df,
        [(" the", [model.pieces[" the"][0]], "the"), ("", [], ""), (None, [], "")],
    )


def test_decodes_control_and_invalid_ids_without_error(spark, model):
    ids_df = spark.sql(
        f"VALUES (array(1, 272, 2)), (array(272, -1, NULL, 99999, {model.byte_ids[0xC3]})), (NULL)"
    )
    assert_rows(
        ids_df.select(decode_pieces("col1", model)),
        [("the",), ("the" + "�" * 4,), (None,)],
    )


def test_empty_input_returns_no_rows(spark, model):
    assert_rows(encode_pieces(documents(spark, []), model), [])
