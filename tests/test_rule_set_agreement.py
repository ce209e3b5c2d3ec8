"""Tests that rule sets are compared within the partitions where their intervals were computed."""

import re

from sojourn.analytics import queries as analytics
from sojourn.definitions import load_sql_definition
from tests.support import assert_matches_sql, connect
from tests.test_scaling import get_executed_plan


def test_compare_rule_sets_shuffles_only_aggregates(spark, awkward_plant):
    agreement_df = analytics.compare_rule_sets(spark, awkward_plant)
    assert not re.search(
        r"hashpartitioning\(.*minute#", get_executed_plan(agreement_df)
    )
    assert assert_matches_sql(
        agreement_df, load_sql_definition("compare_rule_sets"), connect(awkward_plant)
    )
