"""Tests for rule file parsing and validation."""

import json
import logging

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sojourn import Category, PlantTables, RuleFileError, usable_rules
from sojourn.plans.refresh import compare_rules
from sojourn.rules import STANDARD_CATEGORIES, parse_rules
from tests.builders import rules


def test_categories_require_documented_parameters():
    required_params = {
        name: " ".join(sorted(category.parameters))
        for name, category in STANDARD_CATEGORIES.items()
    }
    assert required_params == {
        **dict.fromkeys(["D_TD", "D_TI"], "amp1 amp2 pv tz1 tz2"),
        **dict.fromkeys(["B_TD", "B_TI", "E_TD", "E_TI"], "amp ampsum pv tz1 tz2"),
        **dict.fromkeys(["B_PLH", "E_PLH"], "amp ampsum dpl1 dpl2"),
        "B_CWO": "amp ampsum cw pv",
        "B_LLU": "amp ampsum lv1 lv2 pv",
        "E_LLU": "amp ampsum lv1 lv2",
    }


@pytest.mark.parametrize(
    "text", ["", "[]", "null", '{"D_TI": ', "{} {}", '{"X": {"amp": NaN}}', "{'X': {}}"]
)
def test_rule_file_must_be_single_json_object(text):
    with pytest.raises(RuleFileError):
        usable_rules(text)


@pytest.mark.parametrize(
    "flaw", [{"tz1": None}, {"tz1": "90"}, {"tz1": True}, {"pv": 1}]
)
def test_missing_or_mistyped_parameter_is_rejected(flaw):
    with pytest.raises(RuleFileError, match=next(iter(flaw))):
        rules("D_TI-1", **flaw)


def test_unknown_categories_are_skipped_with_a_warning(caplog):
    with caplog.at_level(logging.WARNING):
        valid_rules = rules("D_TI-1-b", "d_ti-1", " D_TI", "E_TI")
    assert [rule.rule_id for rule in valid_rules] == ["D_TI-1-b", "E_TI"]
    assert "d_ti-1" in caplog.text


def test_parse_rules_supports_custom_categories():
    custom_categories = {
        "D_DIFF": Category(("abs(temp1 - temp2) > {spread}",), ("temp1", "temp2"))
    }
    parsed_rules = parse_rules(
        '{"D_DIFF-1": {"spread": 3}, "D_DIFF-2": {}, "D_TI-1": {}}',
        categories=custom_categories,
    )
    assert [rule.status for rule in parsed_rules] == [
        "ok",
        "missing_parameter",
        "unknown_category",
    ]


def test_compare_rules_ignores_unused_parameters():
    old_rules = rules("D_TI-1", "D_TI-2", "B_TD-1")
    new_rules = rules("D_TI-1", cw=1, tz1=90.0) + rules("D_TI-2", "E_TI", tz2=91)
    assert compare_rules(old_rules, new_rules) == {
        "D_TI-1": "unchanged",
        "D_TI-2": "changed",
        "B_TD-1": "removed",
        "E_TI": "added",
    }


_SCALARS = st.none() | st.booleans() | st.integers() | st.text()
_ENTRIES = _SCALARS | st.dictionaries(
    st.sampled_from(["pv", "amp", "tz1", "note"]), _SCALARS
)


@given(
    st.dictionaries(st.sampled_from(list(STANDARD_CATEGORIES)) | st.text(), _ENTRIES)
)
def test_parse_rules_assigns_status_to_every_entry(entries):
    parsed_rules = parse_rules(json.dumps(entries))
    assert [rule.rule_id for rule in parsed_rules] == list(entries)
    assert {rule.status for rule in parsed_rules} <= {
        "missing_parameter",
        "unknown_category",
    }


def test_unknown_rule_set_raises_error(spark, awkward_plant):
    with pytest.raises(RuleFileError, match="no rule set"):
        PlantTables(spark, awkward_plant).rules("winter")
