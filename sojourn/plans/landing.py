"""Ingest raw lines into a readings table so that downstream jobs avoid rereading small files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, localtimestamp, when

from sojourn.functions.paths import DAY_KEY
from sojourn.functions.times import epoch_hour
from sojourn.operators.runs import map_units_to_plants
from sojourn.operators.samples import SENSOR_DAY_KEY, is_on_day
from sojourn.operators.scaling import join_lookup
from sojourn.scratch import staged
from sojourn.sinks.append_table import AppendTable
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import Layout
from sojourn.sources.raw_data import (
    filter_readable_lines,
    get_archive_errors,
    log_archive_errors,
)

_FILE_KEY = (*DAY_KEY, "tag_id")
_LINE_SCHEMA = "plant_no int, code string, log_day date, tag_id string, seq bigint, source_kind string"

READINGS = Layout(
    f"{_LINE_SCHEMA}, ts timestamp_ntz, raw_value string, landed_at timestamp_ntz",
    (*_FILE_KEY, "seq"),
    "log_day",
)
QUARANTINE = Layout(
    f"{_LINE_SCHEMA}, file_path string, line string, reason string",
    READINGS.key,
    "log_day",
)
DAMAGED_ARCHIVES = Layout("file_path string, error string", ("file_path",), "file_path")

# One value per sensor and timestamp, so consumers don't have to deduplicate rewritten lines themselves.
SAMPLES = Layout(
    "code string, log_day date, tag_id string, ts timestamp_ntz, seq bigint, raw_value string",
    (*SENSOR_DAY_KEY, "ts"),
    "log_day",
)


@dataclass(frozen=True)
class LandingZone:
    """Landing tables for valid readings (partitioned by day), quarantined lines and corrupt archives."""

    readings: AppendTable
    quarantine: AppendTable
    damaged_archives: AppendTable

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> "LandingZone":
        """Create a landing zone with its three tables stored as Parquet directories under ``base_dir``."""
        return cls(
            AppendTable(spark, f"{base_dir}/readings", READINGS, partitioned=True),
            AppendTable(spark, f"{base_dir}/quarantine", QUARANTINE),
            AppendTable(spark, f"{base_dir}/damaged_archives", DAMAGED_ARCHIVES),
        )

    def land(self, lines: DataFrame) -> None:
        """Ingest the lines read by ``RawData``, skipping any that are already stored.

        Lines whose timestamp is unparseable or outside their file's ``log_day`` are quarantined.
        """
        reason = when(col("ts").isNull(), "unreadable_time").when(
            ~is_on_day(), "wrong_day"
        )
        validated = lines.withColumn("reason", reason).withColumns(
            {
                "line": expr("IF(reason IS NULL, NULL, line)"),
                "landed_at": localtimestamp(),
            }
        )
        with staged(validated) as staged_lines:
            self.readings.insert_absent(
                filter_readable_lines(staged_lines).filter("reason IS NULL")
            )
            self.quarantine.insert_absent(
                filter_readable_lines(staged_lines).filter("reason IS NOT NULL")
            )
            self.damaged_archives.insert_absent(get_archive_errors(staged_lines))
            log_archive_errors(staged_lines)

    def tally(self) -> DataFrame:
        """Return landed and quarantined row counts, and the landed time range, per sensor and day."""
        quarantined = self.quarantine.read().select(*_FILE_KEY, "source_kind")
        return (
            self.readings.read()
            .unionByName(quarantined, allowMissingColumns=True)
            .groupBy(*_FILE_KEY, "source_kind")
            .agg(
                count("ts").alias("landed_rows"),
                expr("count_if(ts IS NULL) AS quarantined_rows"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


def filter_matching_plant(readings: DataFrame, equipment: DataFrame) -> DataFrame:
    """Keep the landed readings whose ``plant_no`` matches their unit's plant. Reports exclude all others."""
    return join_lookup(
        readings,
        map_units_to_plants(equipment),
        ["code", "plant_no"],
        epoch_hour("ts"),
        "left_semi",
    )


def merge_samples(readings: DataFrame, samples: KeyedTable) -> None:
    """Upsert readings into a ``SAMPLES`` table, keeping the highest ``seq`` per key regardless of arrival order."""
    samples.upsert(readings.filter(is_on_day()), newest_by=["seq"])
