"""Reading times strictly in a pattern such as ``dd/MM/yyyy HH:mm:ss`` or ``d-MMM-yyyy h:mm a``.

Spark's own patterns go through the session's time zone, and raise an error on text that only its former,
lenient parser would have read. Trying several patterns on one text needs a plain yes or no.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    regexp_replace,
    substring,
    timestamp_add,
    upper,
    when,
)

from sojourn.functions.literals import typed_literal

# Month names, and AM/PM markers in English and Korean.
MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)
AM_MARKERS = ("AM", "오전")
PM_MARKERS = ("PM", "오후")

# Regex for each pattern field. Seconds may have up to six fractional digits. Month names may be
# abbreviated to three letters. Month names and AM/PM markers are case-insensitive.
FIELD_PATTERNS = {
    "yyyy": r"(?<y>(?!0000)\d{4})",
    "MMM": f"(?<M>(?i:{'|'.join(f'{name}|{name[:3]}' for name in MONTHS)}))",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
    "HH": r"(?<H>\d\d)",
    "H": r"(?<H>\d\d?)",
    "hh": "(?<H>0[1-9]|1[0-2])",
    "h": "(?<H>1[0-2]|0?[1-9])",
    "a": f"(?<a>(?i:{'|'.join(AM_MARKERS + PM_MARKERS)}))",
    "mm": r"(?<m>\d\d)",
    "ss": r"(?<s>\d\d(?:\.\d{1,6})?)",
}

_COMPLETE_FIELD_SETS = [
    sorted(f"yMd{hour}m{second}") for hour in ("H", "ha") for second in ("s", "")
]
_TOKEN_PATTERN = re.compile(
    r"'(?P<quoted>[^']*)'|(?P<field>([A-SU-Za-z])\3*)|.", re.DOTALL
)


def shape_of(pattern: str) -> str:
    """Convert a pattern of ``FIELD_PATTERNS`` keys and literals to a regex. Quote literal letters other than ``T``.

    Raises:
        ValueError: Unless the pattern has exactly one field each for year, month, day, hour and minute, and at
            most one for seconds. A 12-hour field also requires an AM/PM marker.
    """
    fields = _extract_pattern_fields(pattern)
    if (
        not set(fields) <= FIELD_PATTERNS.keys()
        or sorted(field[0] for field in fields) not in _COMPLETE_FIELD_SETS
    ):
        raise ValueError(
            f"{pattern!r} must give a whole date and time, with the fields {', '.join(FIELD_PATTERNS)}."
        )
    tokens = _TOKEN_PATTERN.finditer(pattern)
    parts = [
        (
            FIELD_PATTERNS[token[0]]
            if token["field"]
            else rf"\Q{token['quoted'] or token[0]}\E"
        )
        for token in tokens
    ]
    return rf"\A{''.join(parts)}\z"


def parse_timestamp_strict(text: Column, pattern: str) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, returning null unless it matches ``pattern`` exactly and is valid."""
    regex = shape_of(pattern)
    fields = _extract_pattern_fields(pattern)

    def expand_groups(template: str) -> Column:
        return regexp_replace(text, regex, template)

    day_time_template = "${d} ${H}:${m}:" + ("${s}" if "ss" in fields else "00")
    if "MMM" in fields:
        month_abbrs = typed_literal(
            [name[:3].upper() for name in MONTHS], "array<string>"
        )
        month = array_position(
            month_abbrs, upper(substring(expand_groups("${M}"), 1, 3))
        )
        iso_text = concat_ws(
            "-",
            expand_groups("${y}"),
            month.cast("string"),
            expand_groups(day_time_template),
        )
    else:
        iso_text = expand_groups("${y}-${M}-" + day_time_template)

    timestamp = iso_text.try_cast("timestamp_ntz")
    if "a" in fields:
        is_pm = upper(expand_groups("${a}")).isin(*PM_MARKERS)
        is_twelve = expand_groups("${H}") == "12"
        timestamp = timestamp_add(
            "HOUR", 12 * (is_pm.cast("int") - is_twelve.cast("int")), timestamp
        )
    return when(text.rlike(regex), timestamp)


def _extract_pattern_fields(pattern: str) -> list[str]:
    return [
        token["field"] for token in _TOKEN_PATTERN.finditer(pattern) if token["field"]
    ]
