WITH raw AS (
  SELECT 'raw' AS rule, CASE WHEN l.task_id IS NULL THEN 'without_deal' ELSE 'with_deal' END AS link_state, e.seconds
  FROM time_entries e LEFT JOIN (SELECT task_id FROM task_links WHERE starts_with(value, 'D_')) l ON l.task_id = e.task_id
),
dd AS (
  SELECT 'dedup' AS rule,
         CASE WHEN task_id IN (SELECT task_id FROM task_links WHERE field_id = 6 AND starts_with(value, 'D_'))
              THEN 'with_deal' ELSE 'without_deal' END AS link_state, seconds
  FROM (SELECT DISTINCT entry_id, task_id, seconds FROM time_entries)
),
a AS (
  SELECT rule, link_state, count(*) AS n_entries, CAST(sum(seconds) AS DOUBLE) AS s
  FROM (SELECT * FROM raw UNION ALL SELECT * FROM dd) GROUP BY 1, 2
)
SELECT rule, link_state, n_entries, s / 3600 AS hours, 100 * s / sum(s) OVER (PARTITION BY rule) AS pct FROM a
