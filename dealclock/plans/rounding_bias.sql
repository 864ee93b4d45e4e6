WITH e AS (SELECT DISTINCT entry_id, seconds FROM time_entries WHERE seconds > 0),
b AS (
  SELECT CASE WHEN seconds % 3600 = 0 THEN 'hour' WHEN seconds % 1800 = 0 THEN 'half_hour'
              WHEN seconds % 900 = 0 THEN 'quarter' WHEN seconds % 300 = 0 THEN 'five_min'
              ELSE 'not_round' END AS bucket, count(*) AS n_entries
  FROM e GROUP BY 1
),
p AS (SELECT bucket, n_entries, 100.0 * n_entries / sum(n_entries) OVER () AS pct FROM b)
SELECT bucket, n_entries, pct,
       COALESCE((SELECT pct FROM p WHERE bucket = 'not_round'), 0.0) AS non_round_pct
FROM p
