WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date_modify DESC) AS rn FROM crm_deals
  ) WHERE rn = 1
),
lk AS (
  SELECT task_id, min(value) AS value FROM task_links
  WHERE field_id = 6 AND starts_with(value, 'D_')
  GROUP BY task_id HAVING count(DISTINCT value) = 1
),
tasks AS (
  SELECT task_id,
         CASE WHEN regexp_full_match(substr(value, 3), '[0-9]+') THEN try_cast(substr(value, 3) AS BIGINT) END AS deal_id
  FROM lk
),
ent AS (
  SELECT DISTINCT e.entry_id, t.deal_id, e.task_id, e.user_id, e.seconds, CAST(e.created_date AS DATE) AS work_date
  FROM time_entries e JOIN tasks t ON e.task_id = t.task_id
  WHERE t.deal_id IS NOT NULL AND e.seconds > 0 AND CAST(e.created_date AS DATE) >= DATE '2025-01-01'
),
roll AS (
  SELECT deal_id, count(DISTINCT task_id) AS n_tasks, count(*) AS n_entries, count(DISTINCT user_id) AS n_employees,
         round(CAST(sum(seconds) AS DOUBLE) / 60, 2) AS minutes_total,
         round(CAST(max(seconds) AS DOUBLE) / 60, 2) AS minutes_max_entry,
         min(work_date) AS first_entry_on, max(work_date) AS last_entry_on
  FROM ent GROUP BY deal_id
)
SELECT d.deal_id, d.category_id,
       COALESCE(c.name, '(cat ' || CAST(d.category_id AS VARCHAR) || ')') AS pipeline,
       d.stage_id, st.name AS stage, st.semantics, COALESCE(d.closed, 'N') AS closed, d.company_id,
       d.assigned_by_id AS owner_id, ep.value AS process, ey.value AS fiscal_year, epr.value AS period,
       ef.value AS filing_type, CAST(d.date_create AS DATE) AS created_on, CAST(d.closedate AS DATE) AS closed_on,
       CAST(date_diff('day', CAST(co.date_create AS DATE), CAST(d.date_create AS DATE)) AS INTEGER) AS customer_age_days,
       COALESCE(r.n_tasks, 0) AS n_tasks, COALESCE(r.n_entries, 0) AS n_entries,
       COALESCE(r.n_employees, 0) AS n_employees, COALESCE(r.minutes_total, 0.0) AS minutes_total,
       COALESCE(r.minutes_max_entry, 0.0) AS minutes_max_entry, r.first_entry_on, r.last_entry_on
FROM cur d
LEFT JOIN deal_categories c ON c.category_id = d.category_id
LEFT JOIN (SELECT DISTINCT * FROM deal_stages) st
  ON st.entity_id = CASE WHEN d.category_id = 0 THEN 'DEAL_STAGE' ELSE 'DEAL_STAGE_' || CAST(d.category_id AS VARCHAR) END
 AND st.status_id = d.stage_id
LEFT JOIN deal_fields uf ON uf.deal_id = d.deal_id
LEFT JOIN field_enums ep ON ep.enum_id = uf.uf_process
LEFT JOIN field_enums ey ON ey.enum_id = uf.uf_fiscal_year
LEFT JOIN field_enums epr ON epr.enum_id = uf.uf_period
LEFT JOIN field_enums ef ON ef.enum_id = uf.uf_filing
LEFT JOIN companies co ON co.company_id = d.company_id
LEFT JOIN roll r ON r.deal_id = d.deal_id
WHERE CAST(d.date_create AS DATE) >= DATE '2025-01-01' OR CAST(d.closedate AS DATE) >= DATE '2025-01-01'
