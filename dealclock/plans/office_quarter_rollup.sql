WITH j AS (
  SELECT p.*, c.office, CAST(year(p.month) AS VARCHAR) || 'Q' || CAST(quarter(p.month) AS VARCHAR) AS quarter
  FROM {company_month_profitability} p LEFT JOIN companies c ON c.company_id = p.company_id
),
r AS (
  SELECT office, quarter, GROUPING(office, quarter) AS gid, sum(hours) AS hours, sum(cost) AS cost,
         sum(billed) AS billed, sum(margin) AS margin, count(DISTINCT company_id) AS n_companies
  FROM j GROUP BY ROLLUP (office, quarter)
)
SELECT office, quarter,
       CASE WHEN gid = 0 THEN 'office_quarter' WHEN gid = 1 THEN 'office' ELSE 'total' END AS level,
       hours, cost, billed, margin, CASE WHEN billed <> 0 THEN 100 * margin / billed END AS margin_pct, n_companies
FROM r
