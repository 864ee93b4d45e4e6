WITH co AS (
  SELECT task_id, min(value) AS value FROM task_links WHERE field_id = 6 AND starts_with(value, 'CO_')
  GROUP BY task_id HAVING count(DISTINCT value) = 1
),
links AS (
  SELECT task_id, try_cast(substr(value, 4) AS BIGINT) AS company_id FROM co WHERE regexp_full_match(substr(value, 4), '[0-9]+')
),
e AS (SELECT c.*, l.company_id FROM {clean_time_entries} c JOIN links l ON l.task_id = c.task_id)
SELECT company_id, work_month AS month, count(*) AS n_entries, count(*) FILTER (WHERE seconds > 21600) AS n_long,
       count(*) FILTER (WHERE seconds > 21600) / count(*) AS long_ratio
FROM e GROUP BY company_id, work_month
