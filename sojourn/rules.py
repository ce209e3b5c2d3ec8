"""Condition categories and the rules that define their thresholds.

A rule file is a JSON object that maps rule ids to parameters. The id prefix before the first hyphen is the
category name, so one category can have several rules::

    {"D_TI-1": {"pv": "ON", "amp1": 10, "amp2": 20, "tz1": 91, "tz2": 90},
     "B_PLH-1": {"ampsum": 100, "amp": 5, "dpl1": 40, "dpl2": 5}}
"""

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from sojourn.functions.literals import sql_literal
from sojourn.signals import presence_sql

logger = logging.getLogger(__name__)

TEXT_PARAMETERS = ("pv", "lv1", "lv2")
NUMBER_PARAMETERS = (
    "ampsum",
    "amp",
    "amp1",
    "amp2",
    "tz1",
    "tz2",
    "cw",
    "dpl1",
    "dpl2",
)


class RuleFileError(ValueError):
    """Raised when a rule file is invalid."""


@dataclass(frozen=True)
class Category:
    """A type of process condition.

    Attributes:
        tests: SQL predicates over the signals that must all hold, with ``{parameter}`` placeholders.
        signals: signals that must have been logged that day for a rule to fire. Listing a non-standard
            signal also exposes it to ``tests`` as a numeric column, referenced by its name in backticks.
        hunting: whether the tests only select the seconds to check for level oscillation.
    """

    tests: tuple[str, ...]
    signals: tuple[str, ...] = ()
    hunting: bool = False

    @property
    def parameters(self) -> frozenset[str]:
        """The parameters that a rule of this category must provide."""
        placeholders = re.findall(r"{(\w+)}", " ".join(self.tests))
        return frozenset(
            [*placeholders, "dpl1", "dpl2"] if self.hunting else placeholders
        )

    def renamed(self, columns: Mapping[str, str]) -> "Category":
        """Return a copy with signal names mapped to the timeline column names in ``columns``."""

        def rename_identifier(match: re.Match) -> str:
            name = match[1].replace("``", "`")
            return f"`{columns[name]}`" if name in columns else match[0]

        tests = tuple(
            re.sub(r"`((?:[^`]|``)*)`", rename_identifier, test) for test in self.tests
        )
        return replace(
            self, tests=tests, signals=tuple(columns[name] for name in self.signals)
        )


BEFORE = "amp_sum < {ampsum} AND current_amp < {amp}"
DURING = "current_amp >= {amp1} AND current_amp <= {amp2}"
ENDING = "amp_sum >= {ampsum} AND current_amp < {amp}"
VALVE = "valve = {pv}"
COLD = "temp1 < {tz1} OR temp2 < {tz2}"
HOT = "temp1 > {tz1} OR temp2 > {tz2}"
COOLING = "cw_cv > {cw}"
LOW_LEVEL = "level_l = {lv1} OR level_ll = {lv2}"

_PROBES = ("temp1", "temp2")
_SWITCHES = ("level_l", "level_ll")

STANDARD_CATEGORIES: Mapping[str, Category] = {
    "B_TD": Category((BEFORE, VALVE, COLD), _PROBES),
    "B_TI": Category((BEFORE, VALVE, HOT), _PROBES),
    "B_CWO": Category((BEFORE, VALVE, COOLING), ("cw_cv",)),
    "B_LLU": Category((BEFORE, VALVE, LOW_LEVEL), _SWITCHES),
    "B_PLH": Category((BEFORE,), ("dp_level",), hunting=True),
    "D_TD": Category((DURING, VALVE, COLD), _PROBES),
    "D_TI": Category((DURING, VALVE, HOT), _PROBES),
    "E_TD": Category((ENDING, VALVE, COLD), _PROBES),
    "E_TI": Category((ENDING, VALVE, HOT), _PROBES),
    "E_LLU": Category((ENDING, LOW_LEVEL), _SWITCHES),
    "E_PLH": Category((ENDING,), ("dp_level",), hunting=True),
}


@dataclass(frozen=True)
class Rule:
    """One entry of a rule file.

    Attributes:
        rule_set: name of the rule set that the file defines.
        rule_id: the entry's key.
        category: the condition that the rule tests; None if the id matches no known category.
        parameters: the entry's recognized parameters that have the expected JSON type.
        plant_no: the only plant that the rule applies to; None for all plants.
    """

    rule_set: str
    rule_id: str
    category: Category | None
    parameters: Mapping[str, str | float]
    plant_no: int | None = None

    @property
    def category_name(self) -> str:
        """The rule id prefix before the first hyphen."""
        return _category_name(self.rule_id)

    @property
    def missing_parameters(self) -> list[str]:
        """Parameters required by the category but missing from the rule."""
        return (
            sorted(self.category.parameters - self.parameters.keys())
            if self.category
            else []
        )

    @property
    def status(self) -> str:
        """The validation status: ``ok``, ``unknown_category`` or ``missing_parameter``."""
        if self.category is None:
            return "unknown_category"
        return "missing_parameter" if self.missing_parameters else "ok"

    @property
    def predicate(self) -> str:
        """The rule as a SQL predicate over a row of signals. It never evaluates to null."""
        conditions = [
            bind_parameters(test, self.parameters) for test in self.category.tests
        ]
        conditions.append(presence_sql(*self.category.signals))
        if self.plant_no is not None:
            conditions.insert(0, f"plant_no = {self.plant_no:d}")
        return f"({' AND '.join(conditions)}) IS TRUE"

    def fires_like(self, other: "Rule") -> bool:
        """Return whether both rules flag the same seconds, ignoring unused parameters."""
        return (self.category, self.plant_no) == (
            other.category,
            other.plant_no,
        ) and all(
            self.parameters[name] == other.parameters[name]
            for name in self.category.parameters
        )


def bind_parameters(template: str, parameters: Mapping[str, str | float]) -> str:
    """Substitute SQL literals for the placeholders in a predicate template and parenthesize the result."""
    return f"({template.format_map({name: sql_literal(value) for name, value in parameters.items()})})"


def parse_rules(
    json_text: str,
    rule_set: str = "",
    categories: Mapping[str, Category] = STANDARD_CATEGORIES,
) -> list[Rule]:
    """Parse every entry of a rule file, including invalid ones. For duplicate ids, keep the last entry.

    Raises:
        RuleFileError: if the text isn't a single JSON object.
    """
    try:
        entries = json.loads(
            json_text, parse_int=float, parse_constant=_reject_constant
        )
        # A lone surrogate such as \ud800 parses, but can't be encoded as UTF-8 for storage.
        json.dumps(entries, ensure_ascii=False).encode()
    except (ValueError, RecursionError) as error:
        raise RuleFileError(
            f"Rule set {rule_set!r} is not valid JSON: {error}"
        ) from error
    if not isinstance(entries, dict):
        raise RuleFileError(f"Rule set {rule_set!r} is not a JSON object.")

    expected_types = {
        name: (str, float)
        for category in categories.values()
        for name in category.parameters
    }
    expected_types |= dict.fromkeys(TEXT_PARAMETERS, str) | dict.fromkeys(
        NUMBER_PARAMETERS, float
    )
    rules = []
    for rule_id, entry in entries.items():
        raw_parameters = entry.items() if isinstance(entry, dict) else ()
        parameters = {
            name: value
            for name, value in raw_parameters
            if isinstance(value, expected_types.get(name, ()))
        }
        rules.append(
            Rule(rule_set, rule_id, categories.get(_category_name(rule_id)), parameters)
        )
    return rules


def usable_rules(
    json_text: str,
    rule_set: str = "",
    categories: Mapping[str, Category] = STANDARD_CATEGORIES,
) -> list[Rule]:
    """Parse and validate a rule file and return the rules to run. Unknown categories are skipped with a warning.

    Raises:
        RuleFileError: if the text isn't a single JSON object or a rule is missing a parameter. Skipping such
            a rule would make it look as if its condition had never occurred.
    """
    rules = parse_rules(json_text, rule_set, categories)
    missing_by_rule = {
        rule.rule_id: rule.missing_parameters
        for rule in rules
        if rule.missing_parameters
    }
    if missing_by_rule:
        raise RuleFileError(
            f"Rule set {rule_set!r} has missing or mistyped parameters: {missing_by_rule}"
        )
    skipped_rule_ids = [rule.rule_id for rule in rules if rule.category is None]
    if skipped_rule_ids:
        logger.warning(
            "Rule set %r: skipping rules of unknown category %s",
            rule_set,
            skipped_rule_ids,
        )
    return [rule for rule in rules if rule.category]


def parse_categories(
    json_text: str, base: Mapping[str, Category] = STANDARD_CATEGORIES
) -> dict[str, Category]:
    """Merge ``base`` with overrides from a JSON object that maps category names to ``Category`` fields.

    An entry adds or redefines a category, and null removes one.

    Raises:
        RuleFileError: if the text isn't a JSON object of that form.
    """
    try:
        overrides = {
            name: entry and _build_category(**entry)
            for name, entry in json.loads(json_text).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise RuleFileError(f"The categories can't be read: {error}") from error
    return {
        name: category for name, category in {**base, **overrides}.items() if category
    }


def route_by_plant(rules_by_plant: Mapping[int, Iterable[Rule]]) -> list[Rule]:
    """Flatten per-plant rules into one list, scoping each rule to its plant."""
    return [
        replace(rule, plant_no=plant_no)
        for plant_no, rules in rules_by_plant.items()
        for rule in rules
    ]


def filter_by_categories(rules: Iterable[Rule], *category_names: str) -> list[Rule]:
    """Return the rules in the given categories."""
    return [rule for rule in rules if rule.category_name in category_names]


def get_threshold_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the non-hunting rules, which can be evaluated on a single second of data."""
    return [rule for rule in rules if not rule.category.hunting]


def _build_category(
    tests: list[str], signals: Sequence[str] = (), hunting: bool = False
) -> Category:
    for values in (tests, signals):
        if isinstance(values, str) or not all(
            isinstance(value, str) for value in values
        ):
            raise TypeError("tests and signals must be lists of text")
    return Category(tuple(tests), tuple(signals), bool(hunting))


def _category_name(rule_id: str) -> str:
    return rule_id.partition("-")[0]


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
