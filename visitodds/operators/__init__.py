"""Reusable DataFrame transformations that preserve parallelism on skewed keys."""
