-- `sessions` and `hits` scored by the stored version in use.
WITH unscored AS $saved_features,
weights AS (FROM saved_weights WHERE version = (SELECT version FROM $state_in_use))
FROM $weighted_features
