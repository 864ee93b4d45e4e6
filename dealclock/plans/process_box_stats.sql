WITH pop AS (
  SELECT process, minutes_total FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0 AND process IS NOT NULL
),
top AS (SELECT process FROM pop GROUP BY process ORDER BY count(*) DESC, process LIMIT 12),
q AS (
  SELECT process, count(*) AS n, quantile_cont(minutes_total, 0.25) AS q1, quantile_cont(minutes_total, 0.5) AS median,
         quantile_cont(minutes_total, 0.75) AS q3
  FROM pop WHERE process IN (SELECT process FROM top) GROUP BY process
)
SELECT q.process, q.n, q.q1, q.median, q.q3,
       (SELECT min(minutes_total) FROM pop p WHERE p.process = q.process AND p.minutes_total >= q.q1 - 1.5 * (q.q3 - q.q1))
         AS whisker_low,
       (SELECT max(minutes_total) FROM pop p WHERE p.process = q.process AND p.minutes_total <= q.q3 + 1.5 * (q.q3 - q.q1))
         AS whisker_high
FROM q
