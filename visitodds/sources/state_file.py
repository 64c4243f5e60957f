"""The feature state as one JSON object, in the layout that the table of saved versions also uses."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import MissingModelError
from visitodds.operators.feature_tables import FeatureState
from visitodds.operators.value_lists import ValueLists
from visitodds.schema import AD_COLUMNS, Columns, ddl
from visitodds.sources import files

STATE_FILE = "feature_state.json"

# Field names of the serialized state.
_AD_LISTS_FIELD = "top_15_ad_features"
_CATEGORY_LIST_FIELDS = {
    "device_brand": "device_brand_top",
    "geo_country": "top_country",
    "geo_city": "major_cities",
}
_THRESHOLD_FIELDS = {
    "visit_number": "visit_number_threshold",
    "hit_range": "hit_range_threshold",
}
STATE_FIELDS: Columns = {
    _AD_LISTS_FIELD: f"struct<{ddl(dict.fromkeys(AD_COLUMNS, 'array<string>'))}>",
    **dict.fromkeys(_CATEGORY_LIST_FIELDS.values(), "array<string>"),
    **dict.fromkeys(_THRESHOLD_FIELDS.values(), "double"),
}

# The feature rules as a JSON string. Present only when they differ from the defaults.
RULES_FIELD = "feature_rules"


def state_to_record(state: FeatureState) -> dict[str, Any]:
    """Serialize the value lists, thresholds and rules under their stored field names. Lists are never truncated."""
    value_lists = state.lists.by_column
    return {
        _AD_LISTS_FIELD: {column: list(value_lists[column]) for column in AD_COLUMNS},
        **{
            field: list(value_lists[column])
            for column, field in _CATEGORY_LIST_FIELDS.items()
        },
        **{
            field: state.limits[feature] for feature, field in _THRESHOLD_FIELDS.items()
        },
        **(
            {}
            if state.rules == DEFAULT_RULES
            else {RULES_FIELD: json.dumps(asdict(state.rules))}
        ),
    }


def state_from_record(record: Mapping[str, Any]) -> FeatureState:
    """Deserialize a record in the format of ``state_to_record``. Null lists are treated as empty."""
    ad_lists = record[_AD_LISTS_FIELD] or {}
    value_lists = {column: ad_lists.get(column) or [] for column in AD_COLUMNS}
    value_lists |= {
        column: record[field] or [] for column, field in _CATEGORY_LIST_FIELDS.items()
    }
    thresholds = {
        feature: record[field] for feature, field in _THRESHOLD_FIELDS.items()
    }
    rules = FeatureRules.from_json(json.loads(record.get(RULES_FIELD) or "{}"))
    return FeatureState(ValueLists(value_lists), thresholds, rules)


def compute_state_fingerprint(state: FeatureState) -> str:
    """Return a SHA-256 digest of the state. States with the same digest produce the same features."""
    return hashlib.sha256(
        json.dumps([state_to_record(state), asdict(state.rules)]).encode()
    ).hexdigest()


def save_state(spark: SparkSession, state: FeatureState, path: str) -> None:
    """Write the state to a self-contained JSON file, overwriting it if it exists."""
    files.write_json(spark, path, state_to_record(state))


def load_state(spark: SparkSession, path: str) -> FeatureState:
    """Read a state written by ``save_state``."""
    if not files.exists(spark, path):
        raise MissingModelError(f"There is no saved feature state at {path}.")
    return state_from_record(files.read_json(spark, path))
