"""Structured Streaming jobs. Each takes streaming DataFrames and an output directory, and returns its query.

The output directory holds both the job's checkpoint and its tables, so restarting a job with the same
directory resumes it without losing or double-counting rows.
"""
