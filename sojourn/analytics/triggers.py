"""Causes of each interval's start and end: a signal, phase or valve change, or a sensor dropout."""

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lag, lead, lit, when

from sojourn.functions.literals import typed_literal
from sojourn.functions.times import at_second
from sojourn.operators.classify import rule_flags, rule_id_of_flag
from sojourn.operators.intervals import find_flag_edges
from sojourn.operators.timeline import RUN_DAY_KEY, series_window, to_timeline
from sojourn.rules import (
    BEFORE,
    DURING,
    ENDING,
    VALVE,
    Rule,
    bind_parameters,
    get_threshold_rules,
)
from sojourn.signals import REQUIRED_SIGNALS, SIGNALS, are_present

RULE_CLAUSES = ("phase", "signal", "valve")

_CLAUSE_BY_TEST = {BEFORE: "phase", DURING: "phase", ENDING: "phase", VALVE: "valve"}

# Each clause passes, fails, or fails with a missing value. A row encodes these as a three-digit base-3 number.
_FAILURE_LABELS = [
    ",".join(
        f"{clause}{suffix}"
        for clause, suffix in zip(RULE_CLAUSES, suffixes)
        if suffix is not None
    )
    for suffixes in product((None, "", "_missing"), repeat=len(RULE_CLAUSES))
]


def find_interval_triggers(frames: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the threshold rules' intervals with the ``RULE_CLAUSES`` that failed on the adjacent rows.

    ``started_by`` describes the row before an interval and ``ended_by`` the row after it, or ``edge`` if the
    day has no such row. A clause gets the suffix ``_missing`` if one of its input signals is null on that row.
    """
    rules = get_threshold_rules(rules)
    failure_codes = expr(
        f"CAST(array({', '.join(map(_build_failure_code_sql, rules))}) AS array<tinyint>)"
    )
    time_window = series_window(RUN_DAY_KEY)
    flag_window = series_window([*RUN_DAY_KEY, "flag_no"])
    flagged = (
        to_timeline(frames)
        .filter(are_present(*REQUIRED_SIGNALS))
        .select(
            *RUN_DAY_KEY,
            "second",
            "last_second",
            rule_flags(rules),
            failure_codes.alias("failures"),
        )
        .withColumns(
            {
                "earlier": lag("failures").over(time_window),
                "later": lead("failures").over(time_window),
            }
        )
    )
    edges = find_flag_edges(flagged, RUN_DAY_KEY).selectExpr(
        *RUN_DAY_KEY,
        *("flag_no", "second", "opens", "closes"),
        "struct(second, earlier[flag_no] AS cause) AS opening",
        "later[flag_no] AS cause",
    )
    start_edge = when(col("opens"), col("opening")).otherwise(
        lag("opening").over(flag_window)
    )
    return (
        edges.withColumn("opening", start_edge)
        .filter("closes")
        .select(
            "run_id",
            rule_id_of_flag(rules),
            at_second("log_day", "opening.second").alias("start_time"),
            at_second("log_day", "second").alias("end_time"),
            _decode_failure_code("opening.cause").alias("started_by"),
            _decode_failure_code("cause").alias("ended_by"),
        )
    )


def _build_failure_code_sql(rule: Rule) -> str:
    """Build SQL that encodes a row's failed clauses as an index into ``_FAILURE_LABELS``."""
    code_sql = "0"
    for clause in RULE_CLAUSES:
        predicates = [
            sql
            for sql in rule.category.tests
            if _CLAUSE_BY_TEST.get(sql, "signal") == clause
        ]
        clause_sql = " AND ".join(
            [bind_parameters(sql, rule.parameters) for sql in predicates] or ["true"]
        )
        input_signals = {*SIGNALS, *rule.category.signals} & set(
            re.findall(r"(?<![{\w])\w+", " ".join(predicates))
        )
        any_null_sql = " OR ".join(
            [f"`{name}` IS NULL" for name in sorted(input_signals)] or ["false"]
        )
        code_sql = f"3 * ({code_sql}) + CASE WHEN {clause_sql} THEN 0 WHEN {any_null_sql} THEN 2 ELSE 1 END"
    return code_sql


def _decode_failure_code(column: str) -> Column:
    return coalesce(
        get(typed_literal(_FAILURE_LABELS, "array<string>"), col(column).cast("int")),
        lit("edge"),
    )
