"""Queries that fit, compare and explain classifiers."""
