"""Queries that turn raw sessions and hits into features."""
