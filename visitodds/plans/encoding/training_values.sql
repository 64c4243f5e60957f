-- One row per training row and feature.
WITH feature_rows AS $build_training_table
FROM $feature_values
