"""Audit queries for the raw data in a ``PlantTables`` folder."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.inventory import (
    audit_files,
    compare_folders_with_archives,
    summarize_formats_by_unit,
    locate_run_days,
)
from sojourn.sources.tables import PlantTables


def plan_run_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the days that each run overlaps, and whether their data is in a folder, in an archive or missing."""
    tables = PlantTables(spark, sf_dir)
    return locate_run_days(tables.runs, tables.raw_data)


def raw_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show whether the dwell report would reach each raw file, and the reason if not."""
    tables = PlantTables(spark, sf_dir)
    return audit_files(tables.raw_data, tables["production_runs"], tables["equipment"])


def time_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inferred time format of each raw file and archive member, and whether it is ambiguous."""
    return PlantTables(spark, sf_dir).raw_data.file_formats()


def unit_time_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time formats that each unit's loggers used and their date ranges, inferred from the files alone."""
    return summarize_formats_by_unit(PlantTables(spark, sf_dir).raw_data)


def folder_archive_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each day's archive with its folder line by line, as a check before the folder is deleted."""
    return compare_folders_with_archives(PlantTables(spark, sf_dir).raw_data)
