"""Queries that monitor input data quality and drift."""
