SELECT cut_percent::INT AS cut_percent,
    count(*) FILTER (target = 1 AND probability_of_1 > cut_percent / 100) AS tp,
    count(*) FILTER (target = 0 AND probability_of_1 > cut_percent / 100) AS fp,
    count(*) FILTER (target = 1) - tp AS fn,
    count(*) FILTER (target = 0) - fp AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    fp / nullif(fp + tn, 0) AS false_positive_rate
FROM range(1, 100) AS cuts(cut_percent) LEFT JOIN $new_scores ON true
GROUP BY cut_percent
