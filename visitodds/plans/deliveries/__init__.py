"""Queries that load delivered CSV files and keep stored tables up to date."""
