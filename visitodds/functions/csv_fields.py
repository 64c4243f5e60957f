"""Column expressions for parsing CSV fields according to RFC 4180.

Spark's CSV reader silently repairs invalid quoting and applies one header to all files, so it can
neither reject a malformed line nor read deliveries whose files have different column orders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)

from visitodds.functions.literals import sql_literal

# Strings that export tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def split_fields(column: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is invalid."""
    line = col(column)
    is_valid = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(is_valid, raw_fields)


def unquote_field_sql(field: str) -> str:
    """Build a SQL expression that unquotes and unescapes one element of ``split_fields``."""
    content_sql = f"substr({field}, 2, length({field}) - 2)"
    return (
        f"""if(startswith({field}, '"'), replace({content_sql}, '""', '"'), {field})"""
    )


def null_if_missing(column: str) -> Column:
    """Replace empty strings and missing-value markers with null."""
    markers_sql = ", ".join(map(sql_literal, MISSING_MARKERS))
    return expr(f"if(`{column}` IN ({markers_sql}), NULL, `{column}`)")


def parse_integer(column: str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Return null if invalid."""
    text = col(column)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
