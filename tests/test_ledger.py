"""Tests for incremental processing of runs as daily data arrives. The corrupt archive is synthetic."""

from dataclasses import replace

import pytest

from sojourn import ResultTables
from sojourn.cli import main
from sojourn.plans.ledger import LEDGER, advance_from_files, ledger_with_results
from sojourn.sinks.keyed_table import KeyedTable
from tests.builders import (
    make_single_unit_metadata,
    make_rule_json,
    write_files,
    make_zip,
)
from tests.support import assert_rows
from tests.test_jobs import DAY_S, make_day_files
from tests.test_open_runs import FAR_FUTURE_S

FIRST_DAY_FILES = {
    f"raw/p03/101/20240310/{name}": text for name, text in make_day_files(0).items()
}
SECOND_DAY = "raw/p03/101/20240311.zip"
ARCHIVE = make_zip(make_day_files(DAY_S).items())


@pytest.fixture
def stores(spark, tmp_path):
    write_files(tmp_path, FIRST_DAY_FILES | {"rules.json": make_rule_json("D_TI")})
    return ResultTables.in_folder(spark, f"{tmp_path}/results"), KeyedTable(
        spark, f"{tmp_path}/ledger", LEDGER
    )


def test_run_waits_for_all_days_and_is_processed_once(spark, tmp_path, stores):
    targets, ledger = stores
    metadata = make_single_unit_metadata(
        spark, (0, 9), (0, DAY_S + 9), (0, FAR_FUTURE_S), (9, 0), (50, 60)
    )
    open_run_days = FAR_FUTURE_S // DAY_S + 1
    finalized_rows = [
        (1, "done", 1, 0, 1, 3),
        (4, "reversed", None, None, 0, 0),
        (5, "done", 1, 0, 0, 0),
    ]

    write_files(tmp_path, {SECOND_DAY: ARCHIVE[:-9]})
    advance_from_files(f"{tmp_path}/rules.json", f"{tmp_path}/raw", metadata, *stores)
    waiting_rows = [
        (2, "waiting", None, 1, 0, 0),
        (3, "waiting", None, open_run_days - 1, 0, 0),
    ]
    assert_rows(ledger_with_results(ledger, targets), finalized_rows + waiting_rows)

    # Add a second rule to detect which runs the later executions process.
    write_files(
        tmp_path, {SECOND_DAY: ARCHIVE, "rules.json": make_rule_json("D_TI", "D_TI-2")}
    )
    for _ in range(2):
        advance_from_files(
            f"{tmp_path}/rules.json", f"{tmp_path}/raw", metadata, *stores
        )
        updated_rows = [
            (2, "done", 2, 0, 4, 12),
            (3, "waiting", None, open_run_days - 2, 0, 0),
        ]
        assert_rows(ledger_with_results(ledger, targets), finalized_rows + updated_rows)


def test_run_is_marked_done_only_after_both_result_tables_are_written(
    spark, tmp_path, stores
):
    class FailingTable:
        def insert_absent(self, rows):
            raise ConnectionError

    (targets, ledger), metadata = stores, make_single_unit_metadata(spark, (0, 9))
    failing_targets = replace(targets, summaries=FailingTable())
    with pytest.raises(ConnectionError):
        advance_from_files(
            f"{tmp_path}/rules.json",
            f"{tmp_path}/raw",
            metadata,
            failing_targets,
            ledger,
        )
    assert_rows(ledger.read(), [])

    for name in ("tag_catalog", "production_runs", "equipment"):
        getattr(metadata, name).write.parquet(f"{tmp_path}/{name}.parquet")
    report_args = [
        "report",
        "--rules",
        f"{tmp_path}/rules.json",
        "--raw",
        f"{tmp_path}/raw",
        "--metadata",
        str(tmp_path),
    ]
    report_args += [
        "--intervals",
        targets.intervals.path,
        "--summaries",
        targets.summaries.path,
        "--ledger",
        ledger.path,
    ]
    assert main(report_args) == 0
    assert_rows(ledger_with_results(ledger, targets), [(1, "done", 1, 0, 1, 3)])
