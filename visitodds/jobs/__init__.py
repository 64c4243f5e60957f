"""End-to-end batch jobs that read input paths and write to an output path. Run with ``python -m visitodds``."""
