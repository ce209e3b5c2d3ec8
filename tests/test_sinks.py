"""Tests that retried or interrupted sink writes never lose or duplicate rows."""

import shutil
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from sojourn import Database, Metadata
from sojourn.plans.publishing import INTERVALS
from sojourn.sinks.append_table import AppendTable
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import Layout
from tests.builders import at, table
from tests.support import assert_rows

VERSIONED_LAYOUT = Layout("id bigint, version int, text string", ("id",), "id")

EXISTING_ROWS = [(1, "D_TI-1", at(9_000), at(9_001)), (5, "D_TI-여름", at(0), at(0))]
NEW_ROWS = [
    (1, "D_TI-1 ", at(9_000), at(9_002)),
    (1, "d_ti-1", at(9_000), at(9_002)),
    (1, "D_TI-1", at(1), at(2)),
]
UPDATED_ROWS = [(1, "D_TI-1", at(9_000), at(9_999))]


@pytest.fixture
def database(spark):
    return Database(
        spark,
        f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true",
        text_type="VARCHAR(20)",
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), VERSIONED_LAYOUT, max_changes=3)


def make_versioned_df(spark, *rows):
    return table(spark, VERSIONED_LAYOUT.schema, rows)


def test_temporary_files_from_aborted_append_are_not_committed(spark, tmp_path):
    df = table(spark, "stored_intervals", EXISTING_ROWS)
    df.write.parquet(f"{tmp_path}/killed")
    shutil.copytree(
        tmp_path / "killed",
        tmp_path / "table/_temporary/0/task_202401010000_0000_m_000000",
    )
    target = AppendTable(spark, f"{tmp_path}/table", INTERVALS)
    target.insert_absent(df)
    assert_rows(target.read(), EXISTING_ROWS)


def test_metadata_loads_from_database_with_numeric_codes(spark, database):
    runs_schema = "run_id bigint, code int, op_start timestamp_ntz, op_end timestamp_ntz, op_hour double"
    database.create(
        "production_runs",
        table(spark, runs_schema, [(7, 101, at(0.5), at(9_000), 2.5)]),
    )
    database.create("equipment", table(spark, "equipment", [("101", "P04")]))
    database.create(
        "tag_catalog", table(spark, "tag_catalog", [("101", "T1", "전 류")])
    )
    metadata = Metadata.from_database(database)
    assert_rows(metadata.runs, [(7, "101", 4, at(0.5), at(9_000), 2.5)])
    assert_rows(metadata.tags, [("T1", "current_amp")])


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, keyed):
    keyed.replace_all(
        make_versioned_df(
            spark, (1, None, "unsent"), (2, 5, "stored"), (3, 1, "untouched")
        )
    )
    for _ in range(2):
        keyed.upsert(
            make_versioned_df(
                spark, (1, 1, "old"), (1, 2, None), (2, 4, "late"), (4, 1, "new")
            ),
            ["version"],
        )
    assert_rows(
        keyed.read_with_outcome(),
        [
            (1, 2, None, "updated"),
            (2, 5, "stored", "kept"),
            (3, 1, "untouched", "kept"),
            (4, 1, "new", "inserted"),
        ],
    )


def test_partial_replace_deletes_stale_rows_and_triggers_compaction(
    spark, keyed, tmp_path
):
    keyed.replace_all(make_versioned_df(spark, (1, 1, "a"), (2, 1, "b"), (9, 1, "c")))
    initial_df = keyed.read()
    keyed.replace(make_versioned_df(spark, (2, 1, None), (3, 1, "d")), col("id") < 5)
    keyed.replace(make_versioned_df(spark), table(spark, "id bigint", [(3,)]))
    assert_rows(keyed.read(), [(2, 1, None), (9, 1, "c")])

    keyed.replace(make_versioned_df(spark, (1, 2, "back")), col("id") == 1)
    assert (tmp_path / "00000005-snapshot").is_dir()
    assert_rows(keyed.read(), [(1, 2, "back"), (2, 1, None), (9, 1, "c")])
    assert_rows(initial_df, [(1, 1, "a"), (2, 1, "b"), (9, 1, "c")])


def test_failed_write_leaves_table_unchanged(spark, keyed, tmp_path):
    keyed.replace_all(make_versioned_df(spark, (1, 1, "a")))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    make_versioned_df(spark, (7, 1, "half")).write.options(**no_marker_options).parquet(
        f"{tmp_path}/00000002-snapshot"
    )
    failing_df = spark.range(1).selectExpr(
        "id", "1 AS version", "string(raise_error('lost')) AS text"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed.replace_all(failing_df)
    keyed.upsert(make_versioned_df(spark, (2, 1, "b")), ["version"])
    assert_rows(keyed.read(), [(1, 1, "a"), (2, 1, "b")])
