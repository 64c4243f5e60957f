WITH scores AS $new_scores,
candidates AS (
    SELECT visit_date, client_id, max(probability_of_1) AS probability_of_1
    FROM scores ANTI JOIN (FROM scores WHERE target = 1) USING (client_id)
    WHERE client_id IS NOT NULL AND visit_date IS NOT NULL
    GROUP BY ALL
)
SELECT visit_date,
    row_number() OVER (PARTITION BY visit_date ORDER BY round(probability_of_1, 9) DESC, client_id)::INT AS position,
    client_id, probability_of_1
FROM candidates
QUALIFY position <= 10
