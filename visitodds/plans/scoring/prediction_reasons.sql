SELECT session_id, probability_of_1,
    first(feature ORDER BY contribution DESC, feature) AS top_feature,
    max(contribution) AS top_contribution,
    first(feature ORDER BY contribution, feature) AS bottom_feature,
    min(contribution) AS bottom_contribution
FROM (SELECT *, unnest(names) AS feature, unnest(contributions) AS contribution FROM $new_scores)
GROUP BY row_id, session_id, probability_of_1
