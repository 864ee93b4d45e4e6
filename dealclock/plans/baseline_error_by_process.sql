SELECT t.process, count(*) AS n, median(p.minutes_total) AS real_median, any_value(p.b1) AS prediction,
       avg(abs(p.b1 - p.minutes_total)) AS mae
FROM {baseline_predictions} p JOIN {feature_table} t ON t.deal_id = p.deal_id
WHERE p.split = 'test'
GROUP BY t.process
