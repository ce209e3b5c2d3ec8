"""Raw data audits: which data a job will read, which it will miss, and which is duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
)

from sojourn.functions.paths import (
    ARCHIVE_PATTERN,
    DAY_KEY,
    TAG_FILE_PATTERN,
    parse_day_key,
    day_path,
    matches_layout,
)
from sojourn.operators.runs import (
    filter_days_in_runs,
    explode_run_days,
    map_units_to_plants,
    get_usable_runs,
)
from sojourn.sources.raw_data import RawData, filter_readable_lines, get_archive_errors
from sojourn.sources.time_formats import TimeFormats


def locate_run_days(runs: DataFrame, raw: RawData) -> DataFrame:
    """Return the ``day_path`` and ``source_kind`` (folder, zip or missing) for each day of each usable run."""
    folders = raw.day_folders().withColumn("has_folder", lit(True))
    archives = raw.day_archives().select(*DAY_KEY, lit(False).alias("has_folder"))
    sources = (
        folders.union(archives)
        .groupBy(*DAY_KEY)
        .agg(bool_or("has_folder").alias("has_folder"))
    )
    source_kind_expr = "CASE has_folder WHEN true THEN 'folder' WHEN false THEN 'zip' ELSE 'missing' END"
    return (
        explode_run_days(runs)
        .join(sources, list(DAY_KEY), "left")
        .select(
            "run_id",
            "log_day",
            "code",
            day_path().alias("day_path"),
            expr(source_kind_expr).alias("source_kind"),
        )
    )


def audit_files(
    raw: RawData, production_runs: DataFrame, equipment: DataFrame
) -> DataFrame:
    """List every file and archive with a ``status`` showing whether the dwell report would reach it.

    The status is the first that applies: ``bad_path``, ``unknown_unit``, ``wrong_plant``, ``no_run``,
    ``shadowed`` (an archive whose day has a folder), ``unreadable`` and ``reached``. Only the
    archives that the report would open are checked for corruption.
    """
    path, day_key = col("file_path"), list(DAY_KEY)
    needed_days = filter_days_in_runs(
        get_usable_runs(production_runs, equipment), raw.logged_days()
    )
    needed_archives = raw.unshadowed_archives().join(needed_days, day_key, "left_semi")
    archive_errors = get_archive_errors(raw.archive_lines(needed_archives)).withColumn(
        "source_kind", lit("zip")
    )

    def validate_paths(listing: DataFrame, source_kind: str, pattern: str) -> DataFrame:
        return listing.select(
            lit(source_kind).alias("source_kind"),
            "file_path",
            "size_bytes",
            matches_layout(path, pattern).alias("well_named"),
        )

    status_expr = """
        CASE WHEN NOT well_named THEN 'bad_path'
             WHEN unit_plant IS NULL THEN 'unknown_unit'
             WHEN unit_plant != plant_no THEN 'wrong_plant'
             WHEN needed IS NULL THEN 'no_run'
             WHEN source_kind = 'zip' AND has_folder THEN 'shadowed'
             WHEN error IS NOT NULL THEN 'unreadable'
             ELSE 'reached' END AS status"""
    return (
        validate_paths(raw.files, "folder", TAG_FILE_PATTERN)
        .union(validate_paths(raw.archives, "zip", ARCHIVE_PATTERN))
        .withColumns(parse_day_key(path))
        .join(
            map_units_to_plants(equipment).withColumnRenamed("plant_no", "unit_plant"),
            "code",
            "left",
        )
        .join(needed_days.withColumn("needed", lit(True)), day_key, "left")
        .join(raw.day_folders().withColumn("has_folder", lit(True)), day_key, "left")
        .join(archive_errors, ["source_kind", "file_path"], "left")
        .selectExpr("source_kind", "file_path", "size_bytes", status_expr)
    )


def summarize_formats_by_unit(
    raw: RawData, formats: TimeFormats | None = None
) -> DataFrame:
    """Summarize each ``time_format`` that a unit's loggers used, with its ``first_day`` and ``last_day``.

    ``formats`` defaults to all known formats. ``files`` includes archive members, and counts both copies of a day
    that has a folder and an archive. ``valid_lines`` is the number of parseable lines out of ``line_count``.
    Files that match no format have a null ``time_format``. Empty files and corrupt archives are excluded;
    ``audit_files`` lists those.
    """
    files = raw.file_formats(formats or TimeFormats.any_known()).filter(
        "status != 'unreadable'"
    )
    return (
        files.withColumns(parse_day_key(col("file_path")))
        .groupBy("plant_no", "code", "time_format")
        .agg(
            F.min("log_day").alias("first_day"),
            F.max("log_day").alias("last_day"),
            count("*").alias("files"),
            expr("count_if(status = 'ambiguous') AS ambiguous_files"),
            *[F.sum(name).alias(name) for name in ("line_count", "valid_lines")],
        )
    )


def compare_folders_with_archives(raw: RawData) -> DataFrame:
    """Compare folder and archive contents per tag, for each day that has lines in both.

    Lines are matched by line number. ``differing_lines`` counts those that are missing from one side or
    differ in timestamp or value. Only days that have both a folder and an archive are read.
    """
    day_key = list(DAY_KEY)
    files = raw.tag_files().join(raw.day_archives(), day_key, "left_semi")
    archives = raw.day_archives().join(raw.day_folders(), day_key, "left_semi")
    lines = filter_readable_lines(
        raw.file_lines(files).unionByName(raw.archive_lines(archives))
    )

    content = struct("ts", "raw_value")
    day_window = Window.partitionBy(day_key)
    return (
        lines.groupBy(*day_key, "tag_id", "seq")
        .agg(
            expr("count_if(source_kind = 'folder') AS in_folder"),
            expr("count_if(source_kind = 'zip') AS in_zip"),
            ((count("*") == 1) | (F.min(content) != F.max(content))).alias("differs"),
        )
        .groupBy(*day_key, "tag_id")
        .agg(
            F.sum("in_folder").alias("folder_lines"),
            F.sum("in_zip").alias("zip_lines"),
            count_if("differs").alias("differing_lines"),
            expr("min(IF(differs, seq, NULL)) AS first_diff_seq"),
        )
        .withColumn(
            "fewest",
            least(
                F.max("folder_lines").over(day_window),
                F.max("zip_lines").over(day_window),
            ),
        )
        .filter("fewest > 0")
        .drop("fewest")
    )
