WITH pop AS (
  SELECT process, CAST(year(closed_on) AS VARCHAR) || 'Q' || CAST(quarter(closed_on) AS VARCHAR) AS quarter
  FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0 AND closed_on IS NOT NULL
),
top AS (SELECT process FROM pop WHERE process IS NOT NULL GROUP BY process ORDER BY count(*) DESC, process LIMIT 8),
qs AS (SELECT DISTINCT quarter FROM pop)
SELECT qs.quarter, top.process,
       (SELECT count(*) FROM pop WHERE pop.quarter = qs.quarter AND pop.process = top.process) AS n_deals
FROM qs CROSS JOIN top
