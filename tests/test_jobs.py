"""End-to-end job tests, from raw files to result tables."""

import json
import logging
import uuid
from dataclasses import replace

import pytest

from sojourn import (
    Database,
    ResultTables,
)
from sojourn.cli import main
from sojourn.operators import alignment
from sojourn.plans.publishing import (
    INTERVALS,
    SUMMARIES,
    publish_pending,
    repair_summaries,
    summarize_stored_by_rule,
)
from sojourn.plans.refresh import refresh_summaries
from sojourn.sinks.keyed_table import KeyedTable
from tests.builders import (
    at,
    make_single_unit_metadata,
    make_reading_rows,
    make_rule_json,
    rules,
    table,
    write_files,
    make_zip,
)
from tests.support import assert_rows

DAY_S = 86_400


def make_day_samples(start):
    """Return samples by tag for ten seconds of operation, overheating from the fourth to the sixth second."""
    constant_values = {
        "current_amp": "15",
        "amp_sum": "50",
        "valve": "OPEN",
        "temp2": "70",
    }
    samples = {
        tag: [(start, text), (start + 9, text)] for tag, text in constant_values.items()
    }
    return samples | {
        "temp1": [
            (start, "70"),
            (start + 3, "95"),
            (start + 6, "70"),
            (start + 9, "70"),
        ]
    }


def make_day_files(start):
    return {
        f"{tag}.dat": "".join(f"{at(second)},{text}\r\n" for second, text in samples)
        for tag, samples in make_day_samples(start).items()
    }


def make_day_readings(start):
    return [
        row
        for tag, samples in make_day_samples(start).items()
        for row in make_reading_rows(tag, samples)
    ]


@pytest.fixture
def data_root(tmp_path):
    """Write four days of raw data: a folder, an archive, a corrupt archive, and one under the wrong plant."""
    files = {
        f"p03/101/20240310/{name}": text for name, text in make_day_files(0).items()
    }
    files["p03/101/20240310.zip"] = make_zip(make_day_files(100).items())
    files["p03/101/20240311.zip"] = make_zip(make_day_files(DAY_S).items())
    files["p03/101/20240312.zip"] = make_zip(make_day_files(2 * DAY_S).items())[:-9]
    files["p04/101/20240313.zip"] = make_zip(make_day_files(3 * DAY_S).items())
    return write_files(tmp_path / "raw", files)


@pytest.fixture
def targets(spark, tmp_path):
    return ResultTables.in_folder(spark, f"{tmp_path}/results")


def test_landing_discovers_unknown_timestamp_formats(spark, tmp_path):
    dates = [
        "10.3.2024 ",
        "10-Mar-2024_",
        "20240310T",
        "2024년 3월 10일 ",
        "10-03-2024 ",
    ]
    standard_files = {
        f"p03/101/20240310/{name}": text for name, text in make_day_files(0).items()
    }
    custom_files = {
        path: text.replace("2024-03-10 ", date)
        for (path, text), date in zip(standard_files.items(), dates, strict=True)
    }
    landed = []
    for name, files, options in (
        ("usual", standard_files, []),
        ("other", custom_files, ["--discover-time-format"]),
    ):
        root = write_files(tmp_path / name, files)
        target = f"{tmp_path}/{name}-landed"
        assert main(["land", "--raw", root, "--into", target, *options]) == 0
        landed.append(
            spark.read.parquet(f"{target}/readings").select("tag_id", "ts", "raw_value")
        )
    assert (
        landed[1].count() == len(make_day_readings(0))
        and landed[1].exceptAll(landed[0]).isEmpty()
    )


def test_publish_deduplicates_pending_intervals_and_repair_backfills_summaries(
    spark, targets
):
    metadata = make_single_unit_metadata(spark, (0, 9))
    pending = [
        (1, "E_TI", at(0), at(end), at(submitted))
        for end, submitted in [(8, 1), (8, 2), (17, 1), (0, 2)]
    ]
    pending.append((2, "E_TI", at(0), at(0), at(0)))
    publish_pending(
        table(spark, "pending_intervals", pending),
        metadata.production_runs,
        metadata.equipment,
        targets,
    )
    assert_rows(targets.intervals.read(), [(1, "E_TI", at(0), at(8))])

    targets.intervals.insert_absent(
        table(spark, "stored_intervals", [(3, "E_TI", at(0), at(1))])
    )
    for expected in ([(3, "E_TI", 2, None)], []):
        inserted = repair_summaries(
            targets.intervals.read(), metadata.production_runs, targets.summaries
        )
        assert_rows(inserted, expected)
    assert_rows(
        targets.summaries.read(), [(1, "E_TI", 28, 2_800 / 36), (3, "E_TI", 2, None)]
    )


def test_late_sample_refreshes_only_runs_on_its_day(spark, tmp_path):
    summaries = KeyedTable(spark, str(tmp_path), SUMMARIES)
    stale_rows = [(1, "D_TI", 3, 0.0), (2, "D_TI", 777, 0.0)]
    summaries.replace_all(table(spark, "stored_summaries", stale_rows))
    late_rows = [("101", at(0).date(), "temp1", at(3), 9, "55", at(9 * DAY_S))]
    readings = table(
        spark,
        "sensor_readings",
        make_day_readings(0) + make_day_readings(DAY_S) + late_rows,
    )

    metadata = make_single_unit_metadata(spark, (4, 9), (DAY_S, DAY_S + 9))
    refresh_summaries(
        readings,
        table(spark, "sensor_readings", late_rows),
        metadata,
        rules("D_TI", "D_TD"),
        summaries,
    )
    assert_rows(summaries.read(), [(1, "D_TD", 2, 200 / 36), stale_rows[1]])


def test_late_sample_realigns_only_its_unit_and_day(spark, tmp_path, monkeypatch):
    captured = []
    original_day_grids = alignment.day_grids
    monkeypatch.setattr(
        alignment,
        "day_grids",
        lambda lines, *args: captured.append(lines) or original_day_grids(lines, *args),
    )
    affected_rows = make_day_readings(0)
    readings = table(
        spark,
        "sensor_readings",
        affected_rows
        + make_day_readings(DAY_S)
        + [("102", *row[1:]) for row in affected_rows],
    )
    summaries = KeyedTable(spark, str(tmp_path), SUMMARIES)
    metadata = make_single_unit_metadata(spark, (0, 9), (DAY_S, DAY_S + 9))
    refresh_summaries(
        readings,
        table(spark, "sensor_readings", affected_rows[:1]),
        metadata,
        rules("D_TI"),
        summaries,
    )
    (lines,) = captured
    assert_rows(lines.select(readings.columns), affected_rows)


def test_cli_lands_files_and_reports_on_them(spark, tmp_path, data_root, targets):
    metadata = make_single_unit_metadata(spark, (0, 5 * DAY_S), (0, 9))
    for name in ("tag_catalog", "production_runs", "equipment"):
        getattr(metadata, name).write.parquet(f"{tmp_path}/{name}.parquet")
    write_files(tmp_path, {"rules.json": make_rule_json("D_TI"), "broken.json": "{"})

    assert (
        main(
            [
                "land",
                "--raw",
                data_root,
                "--into",
                f"{tmp_path}/landed",
                "--since",
                "2024-03-10",
            ]
        )
        == 0
    )
    report_args = [
        "report",
        "--readings",
        f"{tmp_path}/landed/readings",
        "--metadata",
        str(tmp_path),
    ]
    report_args += [
        "--intervals",
        targets.intervals.path,
        "--summaries",
        targets.summaries.path,
    ]
    assert main([*report_args, "--rules", f"{tmp_path}/broken.json"]) == 1
    assert (
        main(
            [*report_args, "--rules", f"{tmp_path}/rules.json", "--since", "2024-03-11"]
        )
        == 0
    )
    assert_rows(targets.summaries.read(), [(1, "D_TI", 6, 600 / 36)])


def test_cli_reports_from_files_into_database(spark, tmp_path, data_root):
    database = Database(
        spark,
        f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true",
        text_type="VARCHAR(20)",
    )
    metadata = make_single_unit_metadata(spark, (0, 5 * DAY_S), plant_id="P04")
    for name in ("tag_catalog", "production_runs", "equipment"):
        database.create(name, getattr(metadata, name))
    database.create("spans", INTERVALS.empty(spark))
    database.create("totals", SUMMARIES.empty(spark))
    options = f"# url=unused\nurl = {database.url}\ntext_type = {database.text_type}\n"
    write_files(
        tmp_path,
        {
            "3.json": make_rule_json("D_TI-3"),
            "4.json": make_rule_json("D_TI-4"),
            "jdbc": options,
        },
    )

    report_args = ["report", "--raw", data_root, "--database", f"{tmp_path}/jdbc"]
    report_args += [
        "--rules",
        f"{tmp_path}/3.json",
        "--plant4-rules",
        f"{tmp_path}/4.json",
    ]
    assert main([*report_args, "--intervals", "spans", "--summaries", "totals"]) == 0
    assert_rows(
        database.read("spans"), [(1, "D_TI-4", at(3 * DAY_S + 3), at(3 * DAY_S + 5))]
    )
    assert_rows(database.read("totals"), [(1, "D_TI-4", 3, 300 / 36)])


def test_report_applies_plant_specific_schema_mapping_and_categories(
    spark, tmp_path, data_root
):
    database = Database(
        spark,
        f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true",
        text_type="VARCHAR(20)",
    )
    metadata = make_single_unit_metadata(spark, (0, 5 * DAY_S), plant_id="P04")
    renamed_catalog = metadata.tag_catalog.selectExpr(
        "code", "tag_id", "IF(tag_id = 'temp1', 'Jacket.T', tag_desc) AS label"
    )
    database.create("sensors", renamed_catalog)
    database.create("units", metadata.equipment.toDF("unit_no", "site"))
    batches = metadata.production_runs.selectExpr(
        "run_id AS batch", "double(code) AS code", "* EXCEPT (run_id, code)"
    )
    database.create("batches", batches)
    database.create(
        "spans", INTERVALS.empty(spark).toDF("batch", "event", "began", "ended")
    )
    database.create(
        "totals", SUMMARIES.empty(spark).toDF("batch", "event", "secs", "share")
    )
    options = f"""
        url = {database.url}
        text_type = {database.text_type}
        tag_catalog = sensors
        tag_catalog.tag_desc = label
        equipment = units
        equipment.code = unit_no
        equipment.plant_id = site
        production_runs = batches
        production_runs.run_id = batch"""
    # A synthetic category that uses a signal outside the nine standard ones.
    categories = {
        "D_JT": {"tests": ["`Jacket.T` > {tz1}"], "signals": ["Jacket.T"]},
        "D_TI": None,
    }
    write_files(
        tmp_path,
        {
            "rules.json": make_rule_json("D_TI", "D_JT"),
            "4.json": json.dumps(categories),
            "jdbc": options,
        },
    )

    report_args = [
        "report",
        "--raw",
        f"file://{data_root}",
        "--arrow-uri",
        "--database",
        f"{tmp_path}/jdbc",
    ]
    report_args += [
        "--rules",
        f"{tmp_path}/rules.json",
        "--plant4-categories",
        f"{tmp_path}/4.json",
    ]
    for _ in range(2):
        assert (
            main([*report_args, "--intervals", "spans", "--summaries", "totals"]) == 0
        )
    assert_rows(
        database.read("spans"), [(1, "D_JT", at(3 * DAY_S + 3), at(3 * DAY_S + 5))]
    )
    assert_rows(database.read("totals"), [(1, "D_JT", 3, 300 / 36)])
