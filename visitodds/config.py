"""Site-specific rules for deriving features from raw logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

# Event actions that count as a conversion.
GOAL_ACTIONS = (
    "sub_car_claim_click",
    "sub_car_claim_submit_click",
    "sub_open_dialog_click",
    "sub_custom_question_submit_click",
    "sub_call_number_click",
    "sub_callback_submit_click",
    "sub_submit_success",
    "sub_car_request_submit_click",
)

# URL pattern for car pages. A query string directly after the model is captured as part of the model name.
CAR_PAGE_PATTERN = "rental.example/cars/all/([^/]+/[^/]+)"

# Brands whose phones and tablets are assumed to run Android when the OS is missing from the log.
ANDROID_BRANDS = (
    "Samsung",
    "Xiaomi",
    "Huawei",
    "Realme",
    "OPPO",
    "Vivo",
    "OnePlus",
    "Asus",
    "Nokia",
    "Sony",
    "ZTE",
    "Google",
    "Meizu",
)


@dataclass(frozen=True)
class FeatureRules:
    """Settings that must match between training and scoring; each saved model stores its own copy.

    Attributes:
        goal_actions: Values of ``event_action`` that mark a session as a conversion.
        car_page_pattern: Regular expression matched anywhere in a car page URL. Its single group
            captures ``brand/model``.
        top_ad_values: Number of top values to keep per advertising tag; the rest go to the fallback bucket.
        top_device_brands: Number of top device brands to keep.
        top_countries: Number of top countries to keep.
        city_coverage: The most frequent cities are kept while their cumulative share is at most this value.
        outlier_quantile: Quantile used as the outlier threshold for visit number and session depth.
        android_brands: Device brands that imply Android on non-desktop devices.
        medium_screen_pixels: Minimum screen area classified as ``medium``.
        high_screen_pixels: Minimum screen area classified as ``high``.
    """

    goal_actions: tuple[str, ...] = GOAL_ACTIONS
    car_page_pattern: str = CAR_PAGE_PATTERN
    top_ad_values: int = 15
    top_device_brands: int = 15
    top_countries: int = 10
    city_coverage: float = 0.9
    outlier_quantile: float = 0.99
    android_brands: tuple[str, ...] = ANDROID_BRANDS
    medium_screen_pixels: int = 384_000
    high_screen_pixels: int = 2_073_600

    @classmethod
    def from_json(cls, settings: Mapping[str, Any]) -> FeatureRules:
        """Build rules from a parsed JSON object, using defaults for omitted settings."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in settings.items()
            }
        )


DEFAULT_RULES = FeatureRules()
