"""Command-line interface for ingesting raw sensor files and running the dwell report."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from sojourn.operators.alignment import Alignment
from sojourn.operators.runs import collect_day_ranges, get_first_run_day
from sojourn.plans.dwell_report import report_from_raw_data, report_from_readings
from sojourn.plans.landing import LandingZone, filter_matching_plant
from sojourn.plans.ledger import LEDGER, advance_ledger, filter_pending_runs
from sojourn.plans.publishing import ResultTables
from sojourn.rules import Rule, RuleFileError
from sojourn.scratch import scratch_scope
from sojourn.session import build_session
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import filter_by_day_ranges
from sojourn.sources.database import Database, TableSource
from sojourn.sources.metadata import METADATA_SCHEMAS, Metadata
from sojourn.sources.raw_data import RawTree
from sojourn.sources.rule_files import read_categories, read_rules
from sojourn.sources.tables import PlantTables
from sojourn.sources.time_formats import KNOWN_FORMATS, DEFAULT_FORMATS, TimeFormats
from sojourn.storage import TaskFolder

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "ledger", None) and not options.raw:
        parser.error("--ledger needs --raw")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except RuleFileError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sojourn", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    land = subparsers.add_parser(
        "land", help="store raw lines in a Parquet table partitioned by day"
    )
    land.set_defaults(run=_run_land_command)
    land.add_argument(
        "--raw", required=True, help="root of the day folders and archives"
    )
    land.add_argument(
        "--into", required=True, help="folder of the readings and quarantine tables"
    )
    land.add_argument(
        "--since", type=date.fromisoformat, help="open no files of days before this"
    )

    report = subparsers.add_parser(
        "report", help="store condition intervals and dwell summaries"
    )
    report.set_defaults(run=_run_report_command)
    report.add_argument("--rules", required=True, help="JSON file of thresholds")
    report.add_argument("--plant4-rules", help="another rule file, for plant 4")
    report.add_argument(
        "--categories", help="JSON file that adds, redefines or removes categories"
    )
    report.add_argument("--plant4-categories", help="another such file, for plant 4")
    input_group = report.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--raw", help="root of the day folders and archives")
    input_group.add_argument("--readings", help="Parquet table of landed readings")
    metadata_group = report.add_mutually_exclusive_group(required=True)
    metadata_group.add_argument(
        "--metadata", help="folder of the Parquet catalog, run and equipment tables"
    )
    metadata_group.add_argument(
        "--database",
        type=Path,
        help="file of name=value JDBC options, url among them; metadata and results are in that database. "
        "Lines such as equipment=UNITS and equipment.code=UNIT_NO give its own table and column names",
    )
    report.add_argument(
        "--intervals", required=True, help="target folder or database table"
    )
    report.add_argument(
        "--summaries", required=True, help="target folder or database table"
    )
    report.add_argument(
        "--since", type=date.fromisoformat, help="skip runs that ended before this day"
    )
    report.add_argument(
        "--ledger",
        help="folder of a ledger; each run is analysed once, when all its days are there",
    )
    report.add_argument(
        "--no-zero-fill", action="store_true", help="leave signals null until sampled"
    )
    report.add_argument(
        "--until-latest", action="store_true", help="end a day with its last sample"
    )

    for subparser in (land, report):
        time_format_group = subparser.add_mutually_exclusive_group()
        time_format_group.add_argument(
            "--time-format", help="Spark datetime pattern of the raw files' times"
        )
        time_format_group.add_argument(
            "--infer-time-format",
            nargs="*",
            metavar="PATTERN",
            help=f"choose each raw file's format among these, by default {', '.join(DEFAULT_FORMATS)}",
        )
        time_format_group.add_argument(
            "--discover-time-format",
            action="store_true",
            help=f"choose each raw file's format among all {len(KNOWN_FORMATS)} that are known",
        )
        subparser.add_argument(
            "--arrow-uri",
            action="store_true",
            help="take --raw as an Arrow file-system URI, options included, instead of a path of Spark's",
        )
    return parser


def _run_land_command(spark: SparkSession, options: argparse.Namespace) -> None:
    with scratch_scope(spark):
        LandingZone.in_folder(spark, options.into).land(
            _open_raw_tree(spark, options, options.since).day_lines()
        )


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = _load_rules(spark, options)
    alignment = Alignment(not options.no_zero_fill, options.until_latest)
    if options.database:
        database, sources = _load_database_config(spark, options.database)
        metadata = Metadata.from_database(database, **sources)
        targets = ResultTables.in_database(
            database, options.intervals, options.summaries
        )
    else:
        metadata = PlantTables(spark, options.metadata).metadata
        targets = ResultTables.at_paths(spark, options.intervals, options.summaries)
    if options.since:
        metadata = metadata.since(options.since)

    if options.ledger:
        ledger = KeyedTable(spark, options.ledger, LEDGER)
        raw = _open_raw_tree(
            spark,
            options,
            get_first_run_day(filter_pending_runs(metadata, ledger).runs) or date.max,
        )
        advance_ledger(raw, metadata, rules, targets, ledger, alignment=alignment)
        summaries = targets.summaries.read()
    elif options.raw:
        raw = _open_raw_tree(
            spark,
            options,
            options.since and (get_first_run_day(metadata.runs) or date.max),
        )
        summaries = report_from_raw_data(raw, metadata, rules, targets, alignment)
    else:
        readings = spark.read.parquet(options.readings)
        if options.since:
            readings = filter_by_day_ranges(readings, collect_day_ranges(metadata.runs))
        if "plant_no" in readings.columns:
            readings = filter_matching_plant(readings, metadata.equipment)
        summaries = report_from_readings(readings, metadata, rules, targets, alignment)
    logger.info("%s now holds %d summaries", options.summaries, summaries.count())


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> list[Rule]:
    category_paths = {
        3: options.categories,
        4: options.plant4_categories or options.categories,
    }
    categories = {
        plant_no: read_categories(spark, path)
        for plant_no, path in category_paths.items()
        if path
    }
    rule_paths = {3: options.rules, 4: options.plant4_rules}
    return read_rules(
        spark, rule_paths if options.plant4_rules else options.rules, categories
    )


def _open_raw_tree(
    spark: SparkSession, options: argparse.Namespace, since: date | None
) -> RawTree:
    root = (
        TaskFolder(*FileSystem.from_uri(options.raw))
        if options.arrow_uri
        else options.raw
    )
    if options.discover_time_format:
        return RawTree(spark, root, TimeFormats.any_known(), since)
    if options.infer_time_format is None:
        return RawTree(spark, root, options.time_format, since)
    return RawTree(
        spark,
        root,
        TimeFormats(tuple(options.infer_time_format) or DEFAULT_FORMATS),
        since,
    )


def _load_database_config(
    spark: SparkSession, path: Path
) -> tuple[Database, dict[str, TableSource]]:
    """Load JDBC options and table mappings from a file, which keeps passwords out of the process list."""
    pairs = (
        line.split("=", 1) for line in path.read_text().splitlines() if "=" in line
    )
    properties = {
        name.strip(): value.strip() for name, value in pairs if not name.startswith("#")
    }
    sources = {}
    for table in METADATA_SCHEMAS:
        column_keys = [name for name in properties if name.startswith(f"{table}.")]
        column_mapping = {
            name.partition(".")[2]: properties.pop(name) for name in column_keys
        }
        sources[table] = TableSource(properties.pop(table, table), column_mapping)
    url = properties.pop("url")
    text_type = properties.pop("text_type", None)
    return Database(spark, url, properties, text_type=text_type), sources
