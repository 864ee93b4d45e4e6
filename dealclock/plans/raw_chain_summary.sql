WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date_modify DESC) AS rn FROM crm_deals)
  WHERE rn = 1
),
l AS (
  SELECT task_id, CAST(substr(value, 3) AS BIGINT) AS deal_id FROM task_links
  WHERE regexp_full_match(value, 'D_[0-9]+')
),
chain AS (
  SELECT COALESCE(c.name, '(cat ' || CAST(d.category_id AS VARCHAR) || ')') AS pipeline, l.deal_id, l.task_id,
         e.user_id, e.seconds
  FROM l JOIN cur d ON d.deal_id = l.deal_id
  LEFT JOIN deal_categories c ON c.category_id = d.category_id
  JOIN time_entries e ON e.task_id = l.task_id
)
SELECT pipeline, count(DISTINCT deal_id) AS n_deals, count(DISTINCT task_id) AS n_tasks,
       count(DISTINCT user_id) AS n_employees, count(*) AS n_entries,
       CAST(sum(seconds) AS DOUBLE) / 3600 AS hours,
       CAST(sum(seconds) AS DOUBLE) / 60 / count(DISTINCT deal_id) AS mean_minutes_per_deal
FROM chain GROUP BY pipeline
