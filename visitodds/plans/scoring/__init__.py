"""Queries that score new sessions."""
