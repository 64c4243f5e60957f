WITH unencoded AS $relearned_features
SELECT * EXCLUDE (target) FROM $design_matrix
