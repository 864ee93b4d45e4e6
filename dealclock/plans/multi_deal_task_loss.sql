WITH multi AS (
  SELECT task_id FROM task_links WHERE field_id = 6 AND starts_with(value, 'D_')
  GROUP BY task_id HAVING count(DISTINCT value) > 1
),
e AS (
  SELECT DISTINCT entry_id, seconds FROM time_entries
  WHERE seconds > 0 AND CAST(created_date AS DATE) >= DATE '2025-01-01' AND task_id IN (SELECT task_id FROM multi)
)
SELECT (SELECT count(*) FROM multi) AS n_tasks, (SELECT count(*) FROM e) AS n_entries,
       round(COALESCE((SELECT CAST(sum(seconds) AS DOUBLE) FROM e), 0) / 3600, 2) AS hours
