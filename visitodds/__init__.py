"""Conversion prediction for web visits on Spark: features, training, scoring and monitoring."""

from visitodds.config import DEFAULT_RULES, FeatureRules
from visitodds.errors import MissingColumnsError, MissingModelError, TooFewExamplesError
from visitodds.session import build_session, prepare_session

__all__ = [
    "DEFAULT_RULES",
    "FeatureRules",
    "MissingColumnsError",
    "MissingModelError",
    "TooFewExamplesError",
    "build_session",
    "prepare_session",
]
