"""Queries that prepare the training table for a classifier."""
