"""Relational metadata tables used to interpret sensor data."""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sojourn.functions.times import day_of
from sojourn.operators.catalog import STANDARD_TAG_POLICY, TagPolicy, get_kept_tags
from sojourn.operators.runs import map_units_to_plants, get_usable_runs
from sojourn.scratch import written
from sojourn.sources.database import Database, TableSource

METADATA_SCHEMAS = {
    "equipment": "code string, plant_id string",
    "tag_catalog": "code string, tag_id string, tag_desc string",
    "production_runs": (
        "run_id bigint, code string, op_start timestamp_ntz, op_end timestamp_ntz, op_hour double"
    ),
}
_PARTITION_COLUMNS = {"production_runs": "run_id"}


@dataclass(frozen=True)
class Metadata:
    """The sensor catalog, production run and equipment tables.

    Attributes:
        tag_catalog: ``code``, ``tag_id`` and ``tag_desc``.
        production_runs: ``run_id``, ``code``, ``op_start``, ``op_end`` and ``op_hour``.
        equipment: ``code`` and ``plant_id``.
        tag_policy: the rules for selecting and naming tags.
    """

    tag_catalog: DataFrame
    production_runs: DataFrame
    equipment: DataFrame
    tag_policy: TagPolicy = STANDARD_TAG_POLICY

    @classmethod
    def from_database(cls, database: Database, **sources: TableSource) -> "Metadata":
        """Read each metadata table from its entry in ``sources``, defaulting to the table of the same name.

        The tables are materialized once, so a job sees the same snapshot throughout and strings are compared
        exactly by Spark rather than by the database's collation.
        """
        if unknown_tables := sources.keys() - METADATA_SCHEMAS.keys():
            raise ValueError(f"There are no metadata tables {sorted(unknown_tables)}.")
        tables = {
            name: sources.get(name, TableSource(name)).read(
                database, schema, _PARTITION_COLUMNS.get(name)
            )
            for name, schema in METADATA_SCHEMAS.items()
        }
        return cls(**{name: written(df) for name, df in tables.items()})

    @cached_property
    def tags(self) -> DataFrame:
        """The tags whose samples are used, with their signal names."""
        return get_kept_tags(self.tag_catalog, self.tag_policy)

    @cached_property
    def runs(self) -> DataFrame:
        """The runs that can be analysed, with their plants."""
        return get_usable_runs(self.production_runs, self.equipment)

    def since(self, day: date) -> "Metadata":
        """Return a copy that excludes runs that ended before ``day``."""
        return replace(
            self, production_runs=self.production_runs.filter(day_of("op_end") >= day)
        )

    def of_plant(self, plant_no: int) -> "Metadata":
        """Return a copy filtered to one plant's units, which also limits ``runs`` to that plant."""
        units = map_units_to_plants(self.equipment).filter(col("plant_no") == plant_no)
        return replace(self, equipment=self.equipment.join(units, "code", "left_semi"))
