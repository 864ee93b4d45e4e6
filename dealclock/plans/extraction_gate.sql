WITH f AS (SELECT * FROM {deal_facts} x),
t AS (SELECT * FROM f WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0),
o AS (
  SELECT (SELECT count(*) FROM f) AS n_rows,
         (SELECT count(*) FROM t) AS cwt,
         (SELECT count(*) FROM (SELECT process FROM t WHERE process IS NOT NULL GROUP BY process HAVING count(*) >= 30)) AS p30,
         COALESCE((SELECT max(share_pct) FROM {hours_coverage_split} c WHERE link_state = 'without_deal'), 0.0) AS unl
)
SELECT 'rows' AS criterion, '> 0' AS threshold, CAST(n_rows AS DOUBLE) AS value,
       CASE WHEN n_rows > 0 THEN 'pass' ELSE 'fail' END AS result FROM o
UNION ALL
SELECT 'closed_with_time', '>= 500 (partial >= 200)', CAST(cwt AS DOUBLE),
       CASE WHEN cwt >= 500 THEN 'pass' WHEN cwt >= 200 THEN 'partial' ELSE 'fail' END FROM o
UNION ALL
SELECT 'processes_30', '>= 3', CAST(p30 AS DOUBLE), CASE WHEN p30 >= 3 THEN 'pass' ELSE 'fail' END FROM o
UNION ALL
SELECT 'unlinked_pct', '< 40', CAST(unl AS DOUBLE), CASE WHEN unl < 40 THEN 'pass' ELSE 'fail' END FROM o
