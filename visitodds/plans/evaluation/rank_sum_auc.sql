-- ROC AUC per segment of `judged` (segment, score, target), from the mean rank of the positives.
SELECT segment, count(*) AS n,
    count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (target = 0) AS negatives,
    avg(score) AS mean_score,
    (avg(mid_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
FROM (
    SELECT *,
        rank() OVER (PARTITION BY segment ORDER BY score)
            + (count(*) OVER (PARTITION BY segment, score) - 1) / 2 AS mid_rank
    FROM judged
    WHERE score IS NOT NULL AND target IS NOT NULL
)
GROUP BY segment
