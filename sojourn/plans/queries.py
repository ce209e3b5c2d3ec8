"""Jobs that run on a ``PlantTables`` directory. Target tables are created in the scratch directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from sojourn.operators.classify import classify_frames
from sojourn.operators.samples import is_late, deduplicate_lines
from sojourn.operators.totals import summarise_dwell
from sojourn.plans.landing import SAMPLES, merge_samples
from sojourn.plans.publishing import INTERVALS, SUMMARIES, ResultTables
from sojourn.plans.refresh import refresh_summaries, switch_rules
from sojourn.plans.unclosed import compute_provisional_dwell
from sojourn.plans.wide_frames import build_full_frames, build_wide_frames
from sojourn.rules import STANDARD_CATEGORIES, Category
from sojourn.scratch import new_scratch_path
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sources.raw_data import materialize_readable_lines
from sojourn.sources.tables import PlantTables


def prepare_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build cleaned one-second frames for each run, with a column for each of the nine standard signals."""
    tables = PlantTables(spark, sf_dir)
    frames = build_wide_frames(tables.readings, tables.tags, tables.runs).drop(
        "log_day"
    )
    return frames.withColumn("present", array_join("present", ","))


def unclosed_run_dwell(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the provisional dwell time per condition for runs that have a start but no end."""
    tables = PlantTables(spark, sf_dir)
    return compute_provisional_dwell(tables.readings, tables.metadata, tables.rules())


def merge_late_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late readings and return one value per sensor and timestamp, with its merge outcome."""
    readings = PlantTables(spark, sf_dir).readings
    samples = KeyedTable(spark, new_scratch_path(spark, "samples"), SAMPLES)
    samples.replace_all(
        deduplicate_lines(SAMPLES.in_ranges(readings.filter(~is_late()))),
        in_ranges=True,
    )
    merge_samples(readings.filter(is_late()), samples)
    return samples.read_with_outcome().drop("log_day")


def refresh_changed_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Switch a stored interval table from the initial to the operating rules and report the changes."""
    tables = PlantTables(spark, sf_dir)
    initial_rules = tables.rules("initial")
    operating_rules = tables.rules("operating")
    intervals = KeyedTable(spark, new_scratch_path(spark, "intervals"), INTERVALS)
    intervals.replace_all(classify_frames(tables.frames, initial_rules))
    return switch_rules(tables.frames, initial_rules, operating_rules, intervals)
