"""End-to-end tests for the corpus pipeline. A made-up word stands in for toxic language."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sojourn.scratch import new_scratch_path, scratch_scope, written
from tests.builders import make_arrow_table
from tests.llm.corpus import CONFLICTING_COLUMNS, prose
from tests.support import assert_rows, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def write_tables(tmp_path):
    def write(docs, labels):
        pq.write_table(
            make_arrow_table(DOCUMENT_SCHEMA, docs), tmp_path / "documents.parquet"
        )
        pq.write_table(
            make_arrow_table(LABEL_SCHEMA, labels), tmp_path / "labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_tables):
    rng = random.Random(0)
    clean_texts = {doc_id: prose(rng, 100) for doc_id in range(200)}
    toxic_texts = {
        doc_id: f"zorbling {prose(rng, 98)} zorbling" for doc_id in range(200, 240)
    }
    duplicates = {300: clean_texts[0], 301: clean_texts[1].replace(" ", "", 1)}
    near_duplicates = {302: f"{clean_texts[2]} more"}
    edge_cases = {400: None, 401: "", 402: prose(rng, 30_000), None: "no id"}
    corpus = clean_texts | toxic_texts | duplicates | near_duplicates | edge_cases
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in corpus.items()
    ]
    input_dir = write_tables(
        rows + rows[5:6],
        [
            (doc_id, None, int(doc_id in toxic_texts))
            for doc_id in clean_texts | toxic_texts
        ],
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet").selectExpr(
        "*", *[f"1 AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes + [("mix_position", "bigint")] * (
            name == "sentencepiece"
        )
        last_input_df = docs_df
        docs_df = written(stage(spark, docs_df, input_dir))
        id_counts_by_stage.append(
            Counter(row[0] for row in collect_rows(docs_df.select("doc_id")))
        )

    non_toxic_ids, deduped_ids, near_deduped_ids, mixed_ids, encoded_ids = (
        id_counts_by_stage
    )
    assert non_toxic_ids == Counter(
        [*clean_texts, *duplicates, *near_duplicates, *edge_cases, 5]
    )
    assert non_toxic_ids - deduped_ids == Counter(
        [*duplicates, 401, 5]
    ) and deduped_ids - near_deduped_ids == Counter([*near_duplicates])
    assert set(mixed_ids) <= set(near_deduped_ids) and 1 < max(mixed_ids.values()) <= 3
    assert encoded_ids == mixed_ids and docs_df.filter("NOT round_trip").isEmpty()
    mix_order = collect_rows(last_input_df.select("mix_position", "doc_id"))
    assert len(dict(mix_order)) == len(mix_order)
    assert_rows(docs_df.select("mix_position", "doc_id"), mix_order)


def test_empty_input_returns_no_rows_and_removes_intermediate_files(
    spark, write_tables
):
    # Use an isolated scope because other sessions may use the shared scratch directory concurrently.
    with scratch_scope(spark):
        scratch_dir = Path(
            new_scratch_path(spark, "probe").removeprefix("file:")
        ).parent
        assert_rows(corpus_pipeline.run(spark, write_tables([], [])), [])
        (output_dir,) = {
            file.parent for file in scratch_dir.rglob("*") if file.is_file()
        }
    assert output_dir.name.startswith("5-sentencepiece-")
