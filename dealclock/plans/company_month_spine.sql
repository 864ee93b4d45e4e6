WITH p AS (SELECT * FROM {company_month_profitability} x),
f AS (SELECT company_id, min(month) AS m0 FROM p GROUP BY company_id),
l AS (SELECT max(month) AS m1 FROM p),
g AS (
  SELECT f.company_id, CAST(t.d AS DATE) AS month
  FROM f, l, LATERAL unnest(generate_series(CAST(f.m0 AS TIMESTAMP), CAST(l.m1 AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(d)
)
SELECT g.company_id, g.month, COALESCE(p.hours, 0.0) AS hours, COALESCE(p.billed, 0.0) AS billed,
       p.company_id IS NOT NULL AS present
FROM g LEFT JOIN p ON p.company_id = g.company_id AND p.month = g.month
