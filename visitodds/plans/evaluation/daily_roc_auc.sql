-- A row's mid-rank in its day, less its mid-rank in its own class, counts the other class's rows below it.
WITH placed AS (
    SELECT visit_date, target,
        (rank() OVER in_day + count(*) OVER in_day - rank() OVER in_class - count(*) OVER in_class) / 2
            / nullif(count(*) OVER (PARTITION BY visit_date) - count(*) OVER (PARTITION BY visit_date, target), 0)
            AS placement
    FROM $new_scores
    WHERE target IS NOT NULL
    WINDOW in_day AS (PARTITION BY visit_date ORDER BY probability_of_1),
        in_class AS (PARTITION BY visit_date, target ORDER BY probability_of_1)
), card AS $state_in_use
SELECT visit_date, count(*) AS n,
    count(*) FILTER (target = 1) AS positives,
    avg(placement) FILTER (target = 1) AS roc_auc,
    sqrt(
        var_samp(placement) FILTER (target = 1) / positives + var_samp(placement) FILTER (target = 0) / (n - positives)
    ) AS standard_error,
    coalesce(roc_auc + 1.96 * standard_error < (SELECT card_roc_auc FROM card), false) AS below_card
FROM placed
GROUP BY visit_date
