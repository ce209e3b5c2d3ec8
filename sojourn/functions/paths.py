"""Directory layout of the raw data, relative to its root.

p0<plant>/<code>/<yyyyMMdd>/<tag_id>.dat    one day of readings for one sensor
p0<plant>/<code>/<yyyyMMdd>.zip             the same files as a ZIP archive
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get,
    lit,
    regexp_extract,
    replace,
    split,
)

_DAY_PATTERN = r"\Ap0[34]/[^/]+/(?!0000)[0-9]{8}"
TAG_FILE_PATTERN = _DAY_PATTERN + r"/[^/]+\.dat\z"
ARCHIVE_PATTERN = _DAY_PATTERN + r"\.zip\z"
IN_DAY_FOLDER_PATTERN = _DAY_PATTERN + "/"

DAY_KEY = ("plant_no", "code", "log_day")


def day_path() -> Column:
    """Build the day folder path from a row's ``plant_no``, ``code`` and ``log_day``."""
    date_digits = replace(col("log_day").cast("string"), lit("-"))
    return format_string("p0%d/%s/%s", "plant_no", "code", date_digits)


def parse_day_key(path: Column) -> dict[str, Column]:
    """Parse the ``DAY_KEY`` columns from a path. ``log_day`` is null for an invalid date."""
    parts = split(path, "/")
    date_digits = get(parts, 2)
    iso_date = concat_ws(
        "-",
        date_digits.substr(1, 4),
        date_digits.substr(5, 2),
        date_digits.substr(7, 2),
    )
    return {
        "plant_no": get(parts, 0).substr(3, 1).try_cast("int"),
        "code": get(parts, 1),
        "log_day": iso_date.try_cast("date"),
    }


def matches_layout(path: Column, pattern: str) -> Column:
    """Check that ``path`` matches the given layout pattern and contains a valid date."""
    return path.rlike(pattern) & parse_day_key(path)["log_day"].isNotNull()


def is_before(path: Column, day: date) -> Column:
    """Check whether a day folder, an archive or a path inside one has a valid date before ``day``. Never null."""
    return matches_layout(path, _DAY_PATTERN + r"(?:/|\.zip\z|\z)") & (
        parse_day_key(path)["log_day"] < day
    )


def tag_id_of(path: Column) -> Column:
    """Extract the tag ID, which is the file name without its ``.dat`` extension."""
    return regexp_extract(path, r"([^/]+)\.dat\z", 1)
