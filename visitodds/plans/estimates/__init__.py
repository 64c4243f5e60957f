"""Approximate queries that reduce compute cost within stated error bounds."""
