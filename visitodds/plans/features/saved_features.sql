-- The features of `sessions` and `hits` under the stored version in use.
WITH limits AS $state_in_use, lists AS $saved_lists
FROM $frozen_features
