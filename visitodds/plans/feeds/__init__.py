"""Queries over the raw feeds from the live collector."""
