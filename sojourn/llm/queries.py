"""Queries that run the corpus operators with default parameters over a directory of Parquet tables."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
)
from tokenizers import Tokenizer

from sojourn.llm import mixing
from sojourn.llm.chat_format import format_conversations
from sojourn.llm.chat_template import ChatTemplate
from sojourn.llm.exact_dedup import find_exact_duplicates
from sojourn.llm.fingerprints import fingerprint, fingerprint_similarity
from sojourn.llm.html_extraction import extract_pages
from sojourn.llm.jaccard_join import find_near_duplicates
from sojourn.llm.manifest import Manifest, witness_digest
from sojourn.llm.neighbours import with_next_document
from sojourn.llm.piece_encoding import decode_pieces, encode_pieces
from sojourn.llm.piece_model import PieceModel
from sojourn.llm.repeats import remove_repeats
from sojourn.llm.revisits import resolve_revisits
from sojourn.llm.tables import read_table, get_tokenizer_path
from sojourn.llm.token_files import TokenFolder
from sojourn.llm.toxicity import ToxicityModel
from sojourn.llm.warc_files import read_warc
from sojourn.operators.scaling import hash_salt, join_lookup, with_positions
from sojourn.scratch import new_scratch_path, written

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_pages(read_table(spark, sf_dir, "pages"))


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_and_verify_pieces(read_table(spark, sf_dir, "documents"))


def trimmed_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the deduplicated text."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to files, and read back each document's offset, length and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    folder = TokenFolder.write(
        docs, new_scratch_path(spark, "tokens"), tokenizer_path, END_ID
    )
    checksum = ids_crc32("ids", Tokenizer.from_file(tokenizer_path).get_vocab_size())
    return folder.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scores = train_toxicity_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document under ``assign_cyclic_weights``, with its source's size and target."""
    sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")
    )
    sizes = written(sizes.withColumn("row_id", monotonically_increasing_id()))
    targets = mixing.compute_source_targets(sizes, assign_cyclic_weights(sizes))
    sampled = (
        mixing.build_mix_schedule(sizes, targets, keep=["row_id"])
        .groupBy("row_id")
        .agg(F.sum("length").alias("taken"))
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_inputs = [
        df.withColumn("source", struct("source"))
        for df in (sizes.join(sampled, "row_id", "left"), targets)
    ]
    return join_lookup(*join_inputs, ["source"], hash_salt("row_id")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "zeroifnull(taken) AS taken",
        "source.source",
    )


def restored_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each revisit record in a folder of WARC files, with the size and digest of its restored payload."""
    return resolve_revisits(read_warc(spark, folder)).selectExpr(
        *(
            "record_id",
            "canonical_url",
            "captured_at",
            "original_id",
            "original_at",
            "outcome",
        ),
        "to_json(headers) AS headers",
        "bigint(length(payload)) AS n_bytes",
        "sha2(payload, 256) AS payload_sha256",
        *("file_path", "error"),
    )


def pair_fingerprints(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (null as empty) and ``fingerprint``, plus the same for the ``next`` document."""
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return with_next_document(texts.withColumn("fingerprint", fingerprint("text")))


def compute_edit_similarity(paired_docs: DataFrame) -> DataFrame:
    """Compute each text's fingerprint similarity to its edited version and to the next document.

    Expects the output of ``pair_fingerprints`` with an added ``edited`` column.
    """
    return paired_docs.withColumn("edited_fingerprint", fingerprint("edited")).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
            "near_edited"
        ),
        fingerprint_similarity("fingerprint", "next.fingerprint").alias("near_next"),
    )


def write_and_verify_manifest(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Write the manifest of ``docs``, and verify each row of ``docs_copy`` against its proof."""
    results = Manifest.write(
        docs, new_scratch_path(docs.sparkSession, "manifest")
    ).verify(docs_copy)
    proof_digest = witness_digest("witness").alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def compute_chat_digests(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, then hash the turns and loss-span text parsed back from the result."""
    parsed = format_conversations(df, template).select(
        "conv_id",
        length("formatted").alias("formatted_chars"),
        template.turns("formatted").alias("turns"),
        array_join(template.trained_texts("formatted", "loss_spans"), "").alias(
            "trained"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        col("formatted_chars").cast("long"),
    )


def encode_and_verify_pieces(
    docs: DataFrame, model_file: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode ``docs`` and return ``doc_id``, ``n_pieces``, ``ids``, a ``round_trip`` check and the ``keep`` columns."""
    model = PieceModel.read(model_file or get_tokenizer_path(PIECE_MODEL))
    return encode_pieces(docs, model, keep=keep).select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        (decode_pieces("ids", model) == col("text")).alias("round_trip"),
        *keep,
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on a folder's labelled documents, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, folder, "documents"), labels)


def is_held_out() -> Column:
    """Return true for the third of ``doc_id`` values whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` cycling through 1, 2, 3 in name order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    return with_positions(sources, [], ["unnamed", "source"]).selectExpr(
        "source", "(position - 1) % 3 + 1 AS weight"
    )


def ids_crc32(ids: Column | str, vocabulary_size: int) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers.

    A lookup table of each id's bytes is several times faster than computing them.
    """
    hex_lookup = split(
        lit(np.arange(vocabulary_size, dtype="<u4").tobytes().hex(",", 4)), ","
    )
    return crc32(
        unhex(array_join(transform(ids, lambda token_id: hex_lookup[token_id]), ""))
    )
