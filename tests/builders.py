"""Helpers for building small test inputs."""

import io
import json
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sojourn import Metadata, Rule, usable_rules
from sojourn.operators.catalog import SIGNAL_NAMES
from sojourn.rules import STANDARD_CATEGORIES
from sojourn.signals import SIGNALS
from sojourn.sources.tables import SCHEMAS

# Daylight saving in the test session's time zone skips from 02:00 to 03:00 on this day.
MIDNIGHT = datetime(2024, 3, 10)

THRESHOLDS = {
    "pv": "ON",
    "lv1": "ON",
    "lv2": "ON",
    "ampsum": 100,
    "amp": 5,
    "amp1": 10,
    "amp2": 20,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def at(second: float) -> datetime:
    """Return the timestamp ``second`` seconds after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=second)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``schema`` and ``rows`` using ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_frame_row(
    second: int,
    run_id: int = 1,
    code: str = "101",
    absent: Sequence[str] = (),
    **overrides,
) -> tuple:
    """Build a ``signal_frames`` row for a healthy, idle unit, with ``overrides`` applied to its signals."""
    defaults = dict(
        zip(SIGNALS, (0.0, 50.0, "ON", 70.0, 70.0, 0.0, "OFF", "OFF", 50.0))
    )
    signals = defaults | overrides | dict.fromkeys(absent)
    return (
        run_id,
        code,
        at(second),
        *signals.values(),
        sorted(set(SIGNALS) - set(absent)),
    )


def make_reading_rows(
    tag_id: str, samples: Iterable[tuple[float, str | None]], code: str = "101"
) -> list[tuple]:
    """Build ``sensor_readings`` rows from ``(second, text)`` samples given in file order."""
    return [
        (code, at(second).date(), tag_id, at(second), seq, text, at(second + 60))
        for seq, (second, text) in enumerate(samples, start=1)
    ]


def make_single_unit_metadata(
    spark: SparkSession, *runs: tuple[float, float], plant_id: str = "P03"
) -> Metadata:
    """Build metadata for unit 101. Tag ids are signal names; runs are numbered from 1 and have 0.01 booked hours."""
    return Metadata(
        table(
            spark,
            "tag_catalog",
            [("101", signal, name) for name, signal in SIGNAL_NAMES.items()],
        ),
        table(
            spark,
            "production_runs",
            [
                (run_id, "101", at(start), at(end), 0.01)
                for run_id, (start, end) in enumerate(runs, 1)
            ],
        ),
        table(spark, "equipment", [("101", plant_id)]),
    )


def make_rule_json(*rule_ids: str, **overrides: float | str) -> str:
    """Build rule file JSON with default thresholds for ``rule_ids``, or one rule per category if none are given."""
    entries = {}
    for rule_id in rule_ids or STANDARD_CATEGORIES:
        temp_limit = 60 if "_TD" in rule_id else 90
        rule_thresholds = {
            "tz1": temp_limit,
            "tz2": temp_limit,
            "cw": 50,
            "dpl1": 1,
            "dpl2": 5,
        }
        entries[rule_id] = THRESHOLDS | rule_thresholds | overrides
    return json.dumps(entries)


def rules(*rule_ids: str, **overrides: float | str) -> list[Rule]:
    """Return the usable rules parsed from the output of ``make_rule_json``."""
    return usable_rules(make_rule_json(*rule_ids, **overrides))


def make_zip(members: Iterable[tuple[str, str | bytes]]) -> bytes:
    """Build a ZIP archive from ``(name, content)`` members. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(name, data, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write ``files`` under ``root`` byte for byte, and return the root path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)
