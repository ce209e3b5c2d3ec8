"""Read plant data from a directory of Parquet tables, each stored at ``<folder>/<name>.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sojourn.operators.catalog import get_kept_tags
from sojourn.operators.runs import get_usable_runs
from sojourn.rules import (
    STANDARD_CATEGORIES,
    Category,
    Rule,
    RuleFileError,
    usable_rules,
)
from sojourn.sources.metadata import METADATA_SCHEMAS, Metadata
from sojourn.sources.raw_data import PackedRawData

_INTERVAL_SCHEMA = (
    "run_id bigint, rule_id string, start_time timestamp_ntz, end_time timestamp_ntz"
)

SCHEMAS = {
    **METADATA_SCHEMAS,
    "rule_files": "rule_set string, json_text string",
    "sensor_readings": (
        "code string, log_day date, tag_id string, ts timestamp_ntz, seq bigint, raw_value string, "
        "landed_at timestamp_ntz"
    ),
    "tag_files": "file_path string, file_text string",
    "day_archives": "file_path string, zip_bytes binary",
    "signal_frames": (
        "run_id bigint, code string, ts timestamp_ntz, current_amp double, amp_sum double, "
        "valve string, temp1 double, temp2 double, cw_cv double, level_l string, level_ll string, "
        "dp_level double, present array<string>"
    ),
    "stored_intervals": _INTERVAL_SCHEMA,
    "pending_intervals": f"{_INTERVAL_SCHEMA}, sent_at timestamp_ntz",
    "stored_summaries": "run_id bigint, rule_id string, duration_s bigint, occur_pct double",
}


@dataclass(frozen=True)
class PlantTables:
    """Reader for the ``SCHEMAS`` tables in one directory. Only the tables that are accessed need to exist."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def readings(self) -> DataFrame:
        """Ingested sensor log lines."""
        return self["sensor_readings"]

    @property
    def frames(self) -> DataFrame:
        """Preprocessed one-second signal frames."""
        return self["signal_frames"]

    @property
    def tags(self) -> DataFrame:
        """Tags selected for processing, with their signal names."""
        return get_kept_tags(self["tag_catalog"])

    @property
    def runs(self) -> DataFrame:
        """Production runs that can be analysed, with their plants."""
        return get_usable_runs(self["production_runs"], self["equipment"])

    @property
    def metadata(self) -> Metadata:
        """The tag catalog, production run and equipment tables."""
        return Metadata(self["tag_catalog"], self["production_runs"], self["equipment"])

    @property
    def raw_data(self) -> PackedRawData:
        """Raw daily files and archives."""
        return PackedRawData(self["tag_files"], self["day_archives"])

    def rules(
        self,
        rule_set: str = "operating",
        categories: Mapping[str, Category] = STANDARD_CATEGORIES,
    ) -> list[Rule]:
        """Load ``rule_set`` from the ``rule_files`` table and return its ``usable_rules``."""
        row = self["rule_files"].filter(col("rule_set") == rule_set).first()
        if row is None:
            raise RuleFileError(f"There is no rule set {rule_set!r} in {self.folder}.")
        return usable_rules(row.json_text, rule_set, categories)
