-- The new sessions scored by the stored version in use; target is null without hits.
WITH sessions AS (FROM new_sessions), hits AS (FROM new_hits)
FROM $saved_scores
