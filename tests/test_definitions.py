"""Tests that each query with a SQL definition returns the same result as that definition."""

from pathlib import Path

import pytest

from sojourn.analytics import queries as analytics
from sojourn.definitions import load_sql_definition
from sojourn.learning import queries as learning
from sojourn.operators import queries as operators
from sojourn.plans import queries as plans
from sojourn.sources import queries as sources
from tests.support import assert_matches_sql, connect

DEFINED_QUERIES = [
    getattr(module, path.stem)
    for module in (sources, operators, plans, analytics, learning)
    for path in sorted(Path(module.__file__).parent.glob("sql/*.sql"))
    if hasattr(module, path.stem)
]


@pytest.mark.parametrize("query", DEFINED_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(spark, plant, query):
    assert (
        assert_matches_sql(
            query(spark, plant), load_sql_definition(query.__name__), connect(plant)
        )
        > 0
    )


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_definition("no_such_statement")
