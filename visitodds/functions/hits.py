"""Hit-level column expressions for detecting goal events and extracting the car viewed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.functions.literals import is_one_of


def is_goal(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Return whether ``event_action`` exactly matches a goal action. The result is never null."""
    return is_one_of("event_action", rules.goal_actions)


def extract_car_path(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Extract ``brand/model`` from ``hit_page_path``. Return null if it is not a car page URL.

    Both segments come from a single regex match and are neither trimmed nor decoded.
    """
    car_path = regexp_extract("hit_page_path", f"(?s){rules.car_page_pattern}", 1)
    return nullif(car_path, lit(""))


def is_car_page(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Return whether the hit is on a car page. The result is never null."""
    return extract_car_path(rules).isNotNull()
