WITH co AS (
  SELECT task_id, min(value) AS value FROM task_links WHERE field_id = 6 AND starts_with(value, 'CO_')
  GROUP BY task_id HAVING count(DISTINCT value) = 1
),
links AS (
  SELECT task_id, try_cast(substr(value, 4) AS BIGINT) AS company_id FROM co
  WHERE regexp_full_match(substr(value, 4), '[0-9]+')
),
er AS (
  SELECT c.*, l.company_id, r.hourly_cost
  FROM {clean_time_entries} c JOIN links l ON l.task_id = c.task_id
  LEFT JOIN employee_rates r ON r.user_id = c.user_id
),
mr AS (SELECT work_month, avg(hourly_cost) AS month_rate FROM er GROUP BY work_month),
h AS (
  SELECT er.company_id, er.work_month AS month, sum(er.hours) AS hours,
         sum(er.hours * COALESCE(er.hourly_cost, mr.month_rate)) AS cost, bool_or(er.hourly_cost IS NULL) AS imputed_cost
  FROM er JOIN mr ON mr.work_month = er.work_month GROUP BY 1, 2
),
inv AS (SELECT DISTINCT invoice_id, issue_date, base_amount, lower(trim(kind)) AS k FROM invoices),
b AS (
  SELECT m.company_id, CAST(date_trunc('month', inv.issue_date) AS DATE) AS month,
         COALESCE(sum(inv.base_amount), 0.0) AS billed, count(*) FILTER (WHERE inv.k = 'invoice') AS n_invoices,
         count(*) FILTER (WHERE inv.k = 'credit_note') AS n_credit_notes
  FROM inv JOIN {tax_id_matching} m ON m.invoice_id = inv.invoice_id WHERE m.matched GROUP BY 1, 2
),
j AS (
  SELECT COALESCE(h.company_id, b.company_id) AS company_id, COALESCE(h.month, b.month) AS month,
         COALESCE(h.hours, 0.0) AS hours, COALESCE(h.cost, 0.0) AS cost, COALESCE(h.hours, 0.0) * 15.8 AS overhead,
         COALESCE(b.billed, 0.0) AS billed, COALESCE(b.n_invoices, 0) AS n_invoices,
         COALESCE(b.n_credit_notes, 0) AS n_credit_notes, COALESCE(h.imputed_cost, false) AS imputed_cost
  FROM h FULL OUTER JOIN b ON h.company_id = b.company_id AND h.month = b.month
)
SELECT company_id, month, hours, cost, overhead, billed, billed - cost - overhead AS margin,
       CASE WHEN billed <> 0 THEN 100 * (billed - cost - overhead) / billed END AS margin_pct,
       n_invoices, n_credit_notes, imputed_cost
FROM j
