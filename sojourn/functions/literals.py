"""Convert Python values to SQL literals.

``F.lit`` makes several JVM calls per list element, whereas a SQL string of any length needs only one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, map_from_arrays, try_element_at

LiteralValue = str | int | float | Sequence["Constant"] | None


def sql_literal(value: LiteralValue) -> str:
    """Render ``value`` as a SQL literal. Strings are hex-encoded to prevent SQL injection."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
        case int():
            return str(value)
        case float():
            return f"CAST('{float(value)!r}' AS DOUBLE)"
        case _:
            return f"array({', '.join(map(sql_literal, value))})"


def typed_literal(value: LiteralValue, sql_type: str) -> Column:
    """Return ``value`` as a literal column cast to ``sql_type``."""
    return expr(f"CAST({sql_literal(value)} AS {sql_type})")


def lookup_value(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    keys, values = (
        typed_literal(list(items), "array<string>")
        for items in (mapping, mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), key)
