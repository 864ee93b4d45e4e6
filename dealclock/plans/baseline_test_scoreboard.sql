WITH p AS (SELECT * FROM {baseline_predictions} x WHERE split = 'test'),
l AS (
  SELECT 'b0' AS baseline, minutes_total AS y, b0 AS pred FROM p
  UNION ALL SELECT 'b1', minutes_total, b1 FROM p
  UNION ALL SELECT 'b2', minutes_total, b2 FROM p
  UNION ALL SELECT 'b3', minutes_total, b3 FROM p
),
m AS (
  SELECT baseline, count(*) AS n, avg(abs(pred - y)) AS mae, median(abs(pred - y)) AS medae,
         100 * avg(CASE WHEN abs(pred - y) <= 5 THEN 1.0 ELSE 0.0 END) AS within_5,
         100 * avg(CASE WHEN abs(pred - y) <= 15 THEN 1.0 ELSE 0.0 END) AS within_15,
         100 * avg(CASE WHEN abs(pred - y) <= 30 THEN 1.0 ELSE 0.0 END) AS within_30,
         sqrt(avg((pred - y) * (pred - y))) AS rmse,
         100 * avg(CASE WHEN y > 0 THEN abs(pred - y) / y END) AS mape
  FROM l GROUP BY baseline
)
SELECT m.*, 100 * ((SELECT mae FROM m WHERE baseline = 'b1') - mae) / (SELECT mae FROM m WHERE baseline = 'b1')
         AS improvement_pct
FROM m
