SELECT target, count(*) AS n, sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM $build_training_table
GROUP BY target
