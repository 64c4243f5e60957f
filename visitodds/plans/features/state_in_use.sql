-- The stored version that scoring uses.
FROM saved_state ORDER BY version DESC LIMIT 1
