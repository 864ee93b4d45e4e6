WITH lk AS (
  SELECT task_id, min(value) AS value FROM task_links
  WHERE field_id = 6 AND starts_with(value, 'D_')
  GROUP BY task_id HAVING count(DISTINCT value) = 1
),
tasks AS (
  SELECT task_id,
         CASE WHEN regexp_full_match(substr(value, 3), '[0-9]+') THEN try_cast(substr(value, 3) AS BIGINT) END AS deal_id
  FROM lk
)
SELECT DISTINCT e.entry_id, t.deal_id, e.task_id, e.user_id, e.seconds, CAST(e.created_date AS DATE) AS work_date
FROM time_entries e JOIN tasks t ON e.task_id = t.task_id
WHERE t.deal_id IS NOT NULL AND e.seconds > 0 AND CAST(e.created_date AS DATE) >= DATE '2025-01-01'
