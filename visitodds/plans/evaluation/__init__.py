"""Queries that evaluate the saved model against observed session outcomes."""
