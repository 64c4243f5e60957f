WITH unencoded AS $build_training_table
FROM $design_matrix
