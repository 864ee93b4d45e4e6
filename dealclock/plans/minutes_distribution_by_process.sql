WITH pop AS (
  SELECT process, minutes_total FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0
),
g AS (
  SELECT process, count(*) AS n, quantile_cont(minutes_total, 0.25) AS p25, quantile_cont(minutes_total, 0.5) AS p50,
         quantile_cont(minutes_total, 0.75) AS p75, quantile_cont(minutes_total, 0.9) AS p90,
         quantile_cont(minutes_total, 0.99) AS p99, max(minutes_total) AS mx
  FROM pop WHERE process IS NOT NULL GROUP BY process
  UNION ALL
  SELECT '(all)', count(*), quantile_cont(minutes_total, 0.25), quantile_cont(minutes_total, 0.5),
         quantile_cont(minutes_total, 0.75), quantile_cont(minutes_total, 0.9), quantile_cont(minutes_total, 0.99),
         max(minutes_total)
  FROM pop
)
SELECT process, n, round(p25, 1) AS p25, round(p50, 1) AS median, round(p75, 1) AS p75, round(p90, 1) AS p90,
       round(p99, 1) AS p99, round(mx, 1) AS max,
       CASE WHEN round(p50, 1) <> 0 THEN round(p99, 1) / round(p50, 1) END AS tail_ratio
FROM g
