"""Column expressions for the operating system and screen size of a visitor's device."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, try_multiply, when

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.literals import is_one_of
from visitodds.schema import NOT_SET

_RESOLUTION_PATTERN = r"\A *([+-]?[0-9]+) *x *([+-]?[0-9]+) *\z"


def infer_operating_system(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Return ``device_os``, inferring it from the raw device brand and category when null."""
    is_apple = col("device_brand") == "Apple"
    desktop_os = when(is_apple, "Macintosh")
    mobile_os = when(is_apple, "iOS").when(
        is_one_of("device_brand", rules.android_brands), "Android"
    )
    inferred_os = when(col("device_category") == "desktop", desktop_os).otherwise(
        mobile_os
    )
    return coalesce("device_os", inferred_os, lit(NOT_SET))


def parse_screen_pixels(column: str) -> Column:
    """Parse a resolution such as ``390x844`` into a pixel count. Return null if malformed or on 64-bit overflow."""
    width, height = (
        regexp_extract(column, _RESOLUTION_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return try_multiply(width, height)


def classify_screen_size(column: str, rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Bucket a pixel count as ``low``, ``medium`` or ``high``. Return ``unknown`` for null."""
    pixels = col(column)
    return (
        when(pixels.isNull(), "unknown")
        .when(pixels >= rules.high_screen_pixels, "high")
        .when(pixels >= rules.medium_screen_pixels, "medium")
        .otherwise("low")
    )
