"""Reports on conversions, data quality, drift and model quality. Each takes DataFrames and returns a DataFrame."""
