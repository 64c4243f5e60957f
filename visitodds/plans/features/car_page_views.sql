WITH hits AS (FROM train_hits)
SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY hit_number NULLS LAST, brand, model) AS position,
    hit_number, brand, model, brand || ' ' || model AS full_model
FROM $described_hits
WHERE session_id IS NOT NULL AND brand IS NOT NULL
