WITH e AS (
  SELECT DISTINCT entry_id, task_id, seconds, created_date FROM time_entries
  WHERE seconds > 0 AND CAST(created_date AS DATE) >= DATE '2025-01-01'
    AND task_id NOT IN (SELECT task_id FROM task_links WHERE field_id = 6 AND starts_with(value, 'D_'))
)
SELECT strftime(created_date, '%Y-%m') AS year_month, count(*) AS n_entries,
       round(CAST(sum(seconds) AS DOUBLE) / 3600, 2) AS hours
FROM e GROUP BY 1
