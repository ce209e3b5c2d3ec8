"""Infer the timestamp format of each raw file.

Each line votes for every candidate format that parses its timestamp, and the whole file is parsed with the
format that gets the most votes. Dates such as ``03/04`` are valid both day-first and month-first, so ties go to
the format that puts the most lines on the date the file is stored under.

Files are read as *chunks* of complete lines, one chunk per row, and votes are counted within each row. Most files
fit in one chunk and are resolved locally. For the rest, only the counts are shuffled. No file is opened twice.

When the logger formats are unknown, there are hundreds of candidates, too many to try on every line, so they are
*screened* first. Replacing every digit with 1 reduces a logger's timestamps to a few distinct masks, and a
timestamp can match a format only if its mask does. Only the distinct masks are tested against all candidates, and
only the matching candidates are voted on. The result is the same as without screening.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from sojourn.functions.literals import typed_literal
from sojourn.functions.time_patterns import parse_timestamp_strict, shape_of
from sojourn.functions.times import day_of
from sojourn.operators.scaling import join_lookup
from sojourn.scratch import staged, written

logger = logging.getLogger(__name__)

DEFAULT_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
)

# Date patterns, separators and time patterns used by loggers and spreadsheets.
KNOWN_DATE_PATTERNS = (
    *("yyyy-M-d", "yyyy/M/d", "yyyy.M.d", "yyyy. M. d.", "yyyy년 M월 d일", "yyyyMMdd"),
    *("M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy", "d.M.yyyy"),
    *("d-MMM-yyyy", "d/MMM/yyyy", "d MMM yyyy", "MMM d yyyy", "yyyy-MMM-d"),
)
KNOWN_SEPARATORS = (" ", "T", "_")
KNOWN_TIME_PATTERNS = (
    "H:mm:ss",
    "h:mm:ss a",
    "a h:mm:ss",
    "H.mm.ss",
    "HHmmss",
    "H:mm",
    "h:mm a",
    "a h:mm",
)
KNOWN_FORMATS = (
    *map("".join, product(KNOWN_DATE_PATTERNS, KNOWN_SEPARATORS, KNOWN_TIME_PATTERNS)),
    "yyyyMMddHHmmss",
)

LINE_END = "\r?\n"

_FILE_KEY = ["file_path", "tag_id"]
_ONES = "1" * len(digits)


@dataclass(frozen=True)
class TimeFormats:
    """Candidate timestamp formats for inference.

    Attributes:
        candidates: patterns in ``time_patterns`` syntax, indexed from 0. List order is the final tiebreaker.
        screen: whether to prune candidates that match no timestamp before voting. Does not affect the result.
            Costs an extra pass over a staged copy of the text, which pays off for more than a few candidates.
    """

    candidates: tuple[str, ...] = DEFAULT_FORMATS
    screen: bool = False

    def __post_init__(self) -> None:
        if not 0 < len(set(map(shape_of, self.candidates))) == len(self.candidates):
            raise ValueError(
                "There must be a candidate format at least, and none twice."
            )

    @classmethod
    def any_known(cls) -> "TimeFormats":
        """Return all ``KNOWN_FORMATS`` with screening enabled, for loggers whose format is unknown."""
        return cls(KNOWN_FORMATS, screen=True)

    def vote(self, chunks: DataFrame, keep_text: bool = True) -> "Vote":
        """Eagerly count format votes in each chunk's ``text``. Use ``keep_text=False`` for reporting only."""

        def count_votes(df: DataFrame, formats: Mapping[int, str]) -> Vote:
            df = _with_format_votes(df, formats)
            return Vote(formats, written(df if keep_text else df.drop("text")))

        if not self.screen:
            return count_votes(chunks, dict(enumerate(self.candidates)))
        with staged(chunks) as staged_chunks:
            return count_votes(staged_chunks, self._in_use(staged_chunks))

    def _in_use(self, chunks: DataFrame) -> dict[int, str]:
        """Return the candidates that match any timestamp mask, keyed by index, or the first if none match."""
        masks = array_distinct(_extract_time_strings(translate("text", digits, _ONES)))
        distinct_masks = chunks.select(explode(masks).alias("outline")).distinct()
        regexes = [
            shape_of(pattern.translate(str.maketrans(digits, _ONES)))
            for pattern in self.candidates
        ]
        matches = posexplode(array(*map(col("outline").rlike, regexes))).alias(
            "number", "fits"
        )
        indices = [
            row.number
            for row in distinct_masks.select(matches)
            .filter("fits")
            .distinct()
            .collect()
        ]
        return {index: self.candidates[index] for index in sorted(indices) or [0]}


@dataclass(frozen=True)
class Vote:
    """Timestamp format vote counts for a set of files.

    Attributes:
        ballot: the candidate formats that were evaluated, keyed by index.
        chunks: one row per chunk, with its ``line_count`` and per-candidate ``votes``: the number of timestamps
            that parse (``valid``) and that fall on the file's date (``on_day``).
    """

    ballot: Mapping[int, str]
    chunks: DataFrame

    def per_file(self) -> DataFrame:
        """Return the inference result for each non-empty file or archive member, and each corrupt archive.

        Returns:
            ``file_path``, ``tag_id``, ``line_count``, the inferred ``format_no`` and ``time_format``, its number
            of ``valid_lines``, and a ``status``: ``unreadable``, ``no_format`` if no candidate parses any
            timestamp, ``ambiguous`` if several tie for the most valid lines, or ``clear`` otherwise.
        """
        status = """
            CASE WHEN error IS NOT NULL THEN 'unreadable'
                 WHEN verdict.format_no IS NULL THEN 'no_format'
                 WHEN verdict.ambiguous THEN 'ambiguous'
                 ELSE 'clear' END AS status"""
        files = self._totals().filter("line_count > 0 OR error IS NOT NULL")
        format_exprs = (
            "verdict.format_no",
            "verdict.time_format",
            "array_max(votes.valid) AS valid_lines",
        )
        return files.selectExpr(*_FILE_KEY, "line_count", *format_exprs, status)

    def with_winners(self) -> DataFrame:
        """Return ``chunks`` with each file's inferred ``format_no`` and ``ambiguous`` flag."""
        multi_chunk_files = (
            self._totals().filter("chunks > 1").select(*_FILE_KEY, "verdict")
        )
        chunks = join_lookup(
            self.chunks, multi_chunk_files, _FILE_KEY, col("first_line"), "left"
        )
        return chunks.withColumn(
            "verdict", coalesce("verdict", self._verdict())
        ).select("*", "verdict.*")

    def parse(self, text: Column) -> Column:
        """Parse ``text`` with the format given by the row's ``format_no``, returning null on failure."""
        format_no = col("format_no")
        return coalesce(
            *[
                when(format_no == n, parse_timestamp_strict(text, fmt))
                for n, fmt in self.ballot.items()
            ]
        )

    def warn_of_doubts(self) -> None:
        """Log the number of files with an ambiguous or unrecognised format, with one example of each."""
        messages = {
            "ambiguous": "fit several time formats equally well",
            "no_format": "fit no time format",
        }
        by_status = (
            self.per_file().filter(col("status").isin(*messages)).groupBy("status")
        )
        for status, count, example in sorted(
            by_status.agg(F.count("*"), F.min(struct(*_FILE_KEY))).collect()
        ):
            logger.warning(
                "%d files %s, such as %s (tag %s)", count, messages[status], *example
            )

    def _totals(self) -> DataFrame:
        vote_sums = [
            struct(
                *[
                    F.sum(col("votes")[index][name]).alias(name)
                    for name in ("valid", "on_day")
                ]
            )
            for index in range(len(self.ballot))
        ]
        totals = self.chunks.groupBy(_FILE_KEY).agg(
            array(*vote_sums).alias("votes"),
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("chunks"),
            F.max("error").alias("error"),
        )
        return totals.withColumn("verdict", self._verdict())

    def _verdict(self) -> Column:
        max_valid = array_max("votes.valid")
        tie_count = size("votes") - size(array_remove("votes.valid", max_valid))
        best_index = when(
            max_valid > 0, array_position("votes", array_max("votes")) - 1
        ).cast("int")
        return struct(
            get(typed_literal(list(self.ballot), "array<int>"), best_index).alias(
                "format_no"
            ),
            get(
                typed_literal(list(self.ballot.values()), "array<string>"), best_index
            ).alias("time_format"),
            ((max_valid > 0) & (tie_count > 1)).alias("ambiguous"),
        )


def _extract_time_strings(text: Column) -> Column:
    """Extract the first comma-separated field from each non-empty line of ``text``."""
    lines = array_remove(split(coalesce(text, lit("")), LINE_END), "")
    return transform(lines, lambda line: substring_index(line, ",", 1))


def _with_format_votes(chunks: DataFrame, formats: Mapping[int, str]) -> DataFrame:
    def parse_dates(pattern: str) -> Column:
        return array_compact(
            transform(
                "times", lambda time: day_of(parse_timestamp_strict(time, pattern))
            )
        )

    def count_matches(dates: Column) -> Column:
        on_day_count = size(dates) - size(array_remove(dates, col("log_day")))
        return struct(size(dates).alias("valid"), on_day_count.alias("on_day"))

    votes = transform(array(*map(parse_dates, formats.values())), count_matches)
    chunks_with_times = chunks.withColumn("times", _extract_time_strings(col("text")))
    return chunks_with_times.withColumns(
        {"line_count": size("times"), "votes": votes}
    ).drop("times")
