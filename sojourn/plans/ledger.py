"""Scheduled incremental job that processes each run once, as soon as all its days have arrived.

Stored summaries are never refreshed, so processing a run while one of its days is missing would permanently
undercount its totals. The *ledger* is a state table that tracks which runs are done. Each execution processes
the pending runs that have no missing days, and reads no files for runs that are done.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from sojourn.functions.paths import DAY_KEY
from sojourn.operators.alignment import STANDARD_ALIGNMENT, Alignment
from sojourn.operators.runs import (
    assess_runs,
    day_count,
    filter_days_in_runs,
    get_first_run_day,
    join_run_days,
)
from sojourn.plans.dwell_report import report_from_raw_data
from sojourn.plans.publishing import ResultTables
from sojourn.rules import Rule
from sojourn.scratch import checkpointed
from sojourn.sinks.keyed_table import KeyedTable
from sojourn.sinks.layout import Layout
from sojourn.sources.metadata import Metadata
from sojourn.sources.raw_data import RawData, RawTree, TimeFormat, log_archive_errors
from sojourn.sources.rule_files import Families, read_rules
from sojourn.storage import TaskFolder

# The status is ``done``, ``waiting``, or the reason ``assess_runs`` marked the run unusable.
LEDGER = Layout(
    "run_id bigint, status string, execution_no int, lacking_days bigint",
    ("run_id",),
    "run_id",
)


def advance_from_files(
    rule_file: str | Mapping[int, str],
    data_root: str | TaskFolder,
    metadata: Metadata,
    targets: ResultTables,
    ledger: KeyedTable,
    execution_no: int | None = None,
    alignment: Alignment = STANDARD_ALIGNMENT,
    families: Families | None = None,
    time_format: TimeFormat = None,
) -> None:
    """Run ``advance_ledger`` on ``report_from_files`` inputs, without listing days before the first pending run."""
    rules = read_rules(ledger.spark, rule_file, families)
    start_day = (
        get_first_run_day(filter_pending_runs(metadata, ledger).runs) or date.max
    )
    raw = RawTree(ledger.spark, data_root, time_format, start_day)
    advance_ledger(raw, metadata, rules, targets, ledger, execution_no, alignment)


def advance_ledger(
    raw: RawData,
    metadata: Metadata,
    rules: Sequence[Rule],
    targets: ResultTables,
    ledger: KeyedTable,
    execution_no: int | None = None,
    alignment: Alignment = STANDARD_ALIGNMENT,
) -> None:
    """Write the results of pending runs whose data is now complete, and update a ``LEDGER`` table.

    The ledger is written last and the targets only insert new keys, so the next execution can recover from a
    failure at any point. ``execution_no`` is recorded for the processed runs and defaults to the highest
    existing number plus one.
    """
    if execution_no is None:
        execution_no = (
            ledger.read().agg(zeroifnull(F.max("execution_no"))).first()[0] + 1
        )
    metadata = filter_pending_runs(metadata, ledger)
    runs = checkpointed(assess_runs(metadata.production_runs, metadata.equipment))
    entries = checkpointed(
        runs.join(
            count_missing_days(runs.filter("status = 'usable'"), raw), "run_id", "left"
        ).selectExpr(
            "run_id",
            "CASE WHEN lacking_days = 0 THEN 'done' WHEN lacking_days > 0 THEN 'waiting' ELSE status END AS status",
            f"IF(lacking_days = 0, {execution_no:d}, NULL) AS execution_no",
            "lacking_days",
        )
    )
    ready_entries = entries.filter("status = 'done'")
    if not ready_entries.isEmpty():
        ready_runs = runs.join(ready_entries, "run_id", "left_semi").drop(
            "plant_no", "status"
        )
        report_from_raw_data(
            raw,
            replace(metadata, production_runs=ready_runs),
            rules,
            targets,
            alignment,
        )
    ledger.replace(entries, scope=entries.select("run_id"))


def filter_pending_runs(metadata: Metadata, ledger: KeyedTable) -> Metadata:
    """Return ``metadata`` without the runs that are marked done in the ledger."""
    done_entries = ledger.read().filter("status = 'done'")
    return replace(
        metadata,
        production_runs=metadata.production_runs.join(
            done_entries, "run_id", "left_anti"
        ),
    )


def count_missing_days(runs: DataFrame, raw: RawData) -> DataFrame:
    """Count each usable run's dates that have neither a directory nor a readable archive, as ``lacking_days``.

    Only the archives for these runs are validated, and corrupt ones are logged.
    """
    day_key = list(DAY_KEY)
    days = checkpointed(filter_days_in_runs(runs, raw.logged_days()))
    archive_lines = raw.archive_lines(
        raw.unshadowed_archives().join(days, day_key, "left_semi")
    )
    archive_errors = checkpointed(
        archive_lines.filter("error IS NOT NULL").select(*day_key, "file_path", "error")
    )
    log_archive_errors(archive_errors)
    available_counts = (
        join_run_days(runs, days.join(archive_errors, day_key, "left_anti"))
        .groupBy("run_id")
        .count()
    )
    missing_count = (day_count() - zeroifnull("count")).alias("lacking_days")
    return runs.join(available_counts, "run_id", "left").select("run_id", missing_count)


def ledger_with_results(ledger: KeyedTable, targets: ResultTables) -> DataFrame:
    """Return the ledger with each run's stored ``interval_count`` and the total ``duration_s`` of its summaries."""
    interval_counts = (
        targets.intervals.read()
        .groupBy("run_id")
        .agg(count("*").alias("interval_count"))
    )
    durations = (
        targets.summaries.read()
        .groupBy("run_id")
        .agg(F.sum("duration_s").alias("duration_s"))
    )
    joined = (
        ledger.read()
        .join(interval_counts, "run_id", "left")
        .join(durations, "run_id", "left")
    )
    return joined.fillna(0, ["interval_count", "duration_s"])
