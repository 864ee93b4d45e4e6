WITH f AS (SELECT * FROM {deal_facts} x WHERE pipeline = 'Tax filings'),
c AS (
  SELECT 'closed_zero_time' AS check_name, count(*) FILTER (WHERE closed = 'Y' AND minutes_total = 0) AS n,
         count(*) FILTER (WHERE closed = 'Y') AS base FROM f
  UNION ALL SELECT 'over_480_min', count(*) FILTER (WHERE minutes_total > 480), count(*) FILTER (WHERE minutes_total > 0) FROM f
  UNION ALL SELECT 'under_1_min', count(*) FILTER (WHERE minutes_total > 0 AND minutes_total < 1),
                   count(*) FILTER (WHERE minutes_total > 0) FROM f
  UNION ALL SELECT 'closed_out_of_window', count(*) FILTER (WHERE closed = 'Y' AND closed_on < DATE '2025-01-01'),
                   count(*) FILTER (WHERE closed = 'Y') FROM f
  UNION ALL SELECT 'no_customer', count(*) FILTER (WHERE company_id IS NULL), count(*) FROM f
)
SELECT check_name, n, base, CASE WHEN base > 0 THEN 100.0 * n / base END AS pct FROM c
