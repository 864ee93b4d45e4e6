WITH e AS (
  SELECT DISTINCT entry_id, user_id, seconds FROM time_entries
  WHERE seconds > 0 AND task_id IN (SELECT task_id FROM task_links)
),
p AS (SELECT user_id, quantile_cont(seconds, 0.95) AS user_p95 FROM e GROUP BY user_id)
SELECT e.entry_id, e.user_id, e.seconds, p.user_p95, e.seconds > p.user_p95 AS is_outlier,
       least(CAST(e.seconds AS DOUBLE), p.user_p95) AS capped_seconds
FROM e JOIN p USING (user_id)
