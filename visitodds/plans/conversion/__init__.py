"""Conversion analysis queries."""
