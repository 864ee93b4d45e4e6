WITH t AS (SELECT * FROM {feature_table} x),
tr AS (SELECT * FROM t WHERE close_year <= 2025),
g0 AS (SELECT median(minutes_total) AS m0 FROM tr),
g1 AS (SELECT process, median(minutes_total) AS m1 FROM tr GROUP BY process),
g2 AS (SELECT process, fiscal_year, median(minutes_total) AS m2 FROM tr WHERE fiscal_year IS NOT NULL
       GROUP BY process, fiscal_year),
gc AS (SELECT company_id, median(minutes_total) AS mc FROM tr WHERE company_id IS NOT NULL GROUP BY company_id),
p AS (
  SELECT t.deal_id, CASE WHEN t.close_year <= 2025 THEN 'train' ELSE 'test' END AS split, t.minutes_total,
         g0.m0 AS b0, COALESCE(g1.m1, g0.m0) AS b1, COALESCE(g2.m2, g1.m1, g0.m0) AS b2, gc.mc, g0.m0 AS m0
  FROM t CROSS JOIN g0
  LEFT JOIN g1 ON g1.process = t.process
  LEFT JOIN g2 ON g2.process = t.process AND g2.fiscal_year = t.fiscal_year
  LEFT JOIN gc ON gc.company_id = t.company_id
)
SELECT deal_id, split, minutes_total, b0, b1, b2,
       b1 * CASE WHEN mc IS NULL OR m0 = 0 THEN 1.0 ELSE least(5.0, greatest(0.2, mc / m0)) END AS b3
FROM p
