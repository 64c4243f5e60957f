"""Column names and types for the inputs, features and outputs."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

# Placeholders for missing or out-of-vocabulary values.
NONE = "(none)"
NOT_SET = "(not set)"
OTHER = "other"

# Both IDs are strings: client_id looks like a decimal but loses precision when parsed as a number.
SESSION_COLUMNS: Columns = {
    "session_id": "string",
    "client_id": "string",
    "visit_date": "string",
    "visit_time": "string",
    "visit_number": "bigint",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
    "utm_adcontent": "string",
    "device_category": "string",
    "device_os": "string",
    "device_brand": "string",
    "device_screen_resolution": "string",
    "device_browser": "string",
    "geo_country": "string",
    "geo_city": "string",
}

HIT_COLUMNS: Columns = {
    "session_id": "string",
    "hit_date": "string",
    "hit_number": "bigint",
    "hit_type": "string",
    "hit_page_path": "string",
    "event_category": "string",
    "event_action": "string",
}
SCORING_HIT_COLUMNS: Columns = {
    name: HIT_COLUMNS[name] for name in ("session_id", "hit_number", "hit_page_path")
}
TRAINING_HIT_COLUMNS: Columns = {**SCORING_HIT_COLUMNS, "event_action": "string"}

DELIVERY_COLUMNS = {"sessions": SESSION_COLUMNS, "hits": HIT_COLUMNS}
LINE_COLUMNS: Columns = {"file_name": "string", "line_no": "bigint", "line": "string"}

# Ingestion metadata that the live collector adds to every session and hit row.
ARRIVAL_COLUMNS: Columns = {"record_id": "bigint", "arrived_at": "bigint"}

ID_COLUMNS = ("session_id", "client_id")
AD_COLUMNS = ("utm_source", "utm_medium", "utm_campaign", "utm_adcontent")
LISTED_COLUMNS = (*AD_COLUMNS, "device_brand", "geo_country", "geo_city")
OUTLIER_FEATURES = ("visit_number", "hit_range")

CALENDAR_FEATURES = (
    "visit_hour",
    "visit_date_month",
    "visit_date_dayofweek",
    "visit_date_day",
)
BEHAVIOUR_FEATURES = ("is_car_page", "hit_range", "brand", "model", "n_unique_cars")
FEATURES = (
    "visit_number",
    *AD_COLUMNS,
    "device_category",
    "device_browser",
    "device_brand_new",
    "device_os_new",
    "resolution_class",
    *CALENDAR_FEATURES,
    "geo_country_new",
    "geo_city_new",
    *BEHAVIOUR_FEATURES,
)
NUMERIC_FEATURES = (
    "visit_number",
    *CALENDAR_FEATURES,
    "is_car_page",
    "hit_range",
    "n_unique_cars",
)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

PREDICTION_COLUMNS = (*ID_COLUMNS, "prediction", "probability_of_1")


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
