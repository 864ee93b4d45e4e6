WITH e AS (
  SELECT DISTINCT entry_id, task_id, seconds FROM time_entries
  WHERE seconds > 0 AND CAST(created_date AS DATE) >= DATE '2025-01-01'
),
s AS (
  SELECT CASE WHEN task_id IN (SELECT task_id FROM task_links WHERE field_id = 6 AND starts_with(value, 'D_'))
              THEN 'with_deal' ELSE 'without_deal' END AS link_state,
         count(*) AS n_entries, CAST(sum(seconds) AS DOUBLE) AS s
  FROM e GROUP BY 1
)
SELECT link_state, n_entries, round(s / 3600, 2) AS hours, 100 * s / sum(s) OVER () AS share_pct FROM s
