"""Helpers for inlining small lists and maps of fitted values into a query plan as literals.

Each is passed to Spark as one SQL expression, which is far cheaper than one call per value. Strings with special
characters are hex-encoded, so quotes, backslashes and ``${...}`` in logged values need no escaping.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _().-]*")


def sql_literal(value: str | float | None) -> str:
    """Render a string, integer, double or null as SQL, preserving its exact value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"({value}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_sql(numbers: Iterable[float]) -> str:
    """Build SQL for an array of finite doubles that is parsed as a single literal regardless of length."""
    return f"from_json('{[float(number) for number in numbers]}', 'array<double>')"


def is_one_of(column: str, values: Iterable[str | None]) -> Column:
    """Return whether the column matches any of the non-null values. Null input yields false, not null."""
    values_sql = ", ".join(sql_literal(value) for value in values if value is not None)
    return expr(
        f"`{column}` IS NOT NULL AND `{column}` IN ({values_sql})"
        if values_sql
        else "false"
    )


def map_to_number(
    column: str, mapping: Mapping[str | None, float], result_type: str
) -> Column:
    """Look up a string column in ``mapping``, returning null if unmapped. The key ``None`` matches null."""
    pairs = ", ".join(
        f"{sql_literal(key)}, {sql_literal(value)}"
        for key, value in mapping.items()
        if key is not None
    )
    lookup_sql = f"try_element_at(map({pairs}), `{column}`)" if pairs else "NULL"
    return expr(
        f"CAST(if(`{column}` IS NULL, {sql_literal(mapping.get(None))}, {lookup_sql}) AS {result_type})"
    )
