"""Filter the sensor tag catalog and map tags to signal names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, replace, when

from sojourn.functions.literals import lookup_value

# Placeholder names that some units use for three of the signals.
ALIASES = {"col1": "AmpSumm", "col2": "CW_CV", "col3": "ProcValve"}

# Maps the plant's names for the nine signals to their canonical names.
SIGNAL_NAMES = {
    "전류": "current_amp",
    "AmpSumm": "amp_sum",
    "ProcValve": "valve",
    "액온도1": "temp1",
    "액온도2": "temp2",
    "CW_CV": "cw_cv",
    "높이L": "level_l",
    "높이LL": "level_ll",
    "차압식": "dp_level",
}


@dataclass(frozen=True)
class TagPolicy:
    """Rules for filtering catalog entries and normalizing their names. Names are compared without spaces.

    Attributes:
        code_prefix: the code prefix that identifies production units.
        code_range: inclusive numeric bounds on the unit code; None disables the check.
        excluded_prefixes: name prefixes to exclude; defaults to the anode tags.
        denied_names: exact names to exclude.
        aliases: exact-match renames, applied first.
        filler_words: substrings to remove from every name after applying the aliases.
        signal_names: exact-match renames, applied last.
    """

    code_prefix: str = "1"
    code_range: tuple[int, int] | None = None
    excluded_prefixes: tuple[str, ...] = ("양극",)
    denied_names: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=ALIASES.copy)
    filler_words: tuple[str, ...] = ("Cell",)
    signal_names: Mapping[str, str] = field(default_factory=SIGNAL_NAMES.copy)


STANDARD_TAG_POLICY = TagPolicy()


def resolve_tags(
    catalog: DataFrame, policy: TagPolicy = STANDARD_TAG_POLICY
) -> DataFrame:
    """Return one row per ``tag_id`` with its ``status`` and, for kept tags, its ``signal_name``.

    The status is the first that applies: ``foreign`` (not listed under any production unit),
    ``ambiguous`` (listed more than once), ``unnamed``, ``excluded`` or ``kept``.
    """
    in_scope = col("code").startswith(policy.code_prefix)
    if policy.code_range:
        in_scope &= col("code").try_cast("long").between(*policy.code_range)
    tags = catalog.groupBy("tag_id").agg(
        count_if(in_scope).alias("entries"),
        F.max(when(in_scope, replace("tag_desc", lit(" ")))).alias("name"),
    )

    name = col("name")
    is_excluded = name.isin(list(policy.denied_names))
    for prefix in policy.excluded_prefixes:
        is_excluded |= name.startswith(prefix)
    status = (
        when(col("entries") == 0, "foreign")
        .when(col("entries") > 1, "ambiguous")
        .when(name.isNull() | (name == ""), "unnamed")
        .when(is_excluded, "excluded")
        .otherwise("kept")
    )

    normalized_name = _apply_renames(name, policy.aliases)
    for word in policy.filler_words:
        normalized_name = replace(normalized_name, lit(word))
    signal_name = when(
        col("status") == "kept", _apply_renames(name, policy.signal_names)
    )
    return tags.select(
        "tag_id", status.alias("status"), normalized_name.alias("name")
    ).select("tag_id", "status", signal_name.alias("signal_name"))


def get_kept_tags(
    catalog: DataFrame, policy: TagPolicy = STANDARD_TAG_POLICY
) -> DataFrame:
    """Return the ``tag_id`` and ``signal_name`` of tags with status ``kept``."""
    return resolve_tags(catalog, policy).filter("status = 'kept'").drop("status")


def _apply_renames(name: Column, renames: Mapping[str, str]) -> Column:
    return coalesce(lookup_value(name, renames), name)
