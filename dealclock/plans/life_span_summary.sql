WITH pop AS (
  SELECT * FROM {deal_facts} f WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0
),
m AS (
  SELECT 'life' AS measure, CAST(date_diff('day', created_on, closed_on) AS DOUBLE) AS d FROM pop
  WHERE closed_on IS NOT NULL AND created_on IS NOT NULL
  UNION ALL
  SELECT 'entry_span', CAST(date_diff('day', first_entry_on, last_entry_on) AS DOUBLE) FROM pop
  WHERE first_entry_on IS NOT NULL AND last_entry_on IS NOT NULL
)
SELECT measure, count(*) AS n, quantile_cont(d, 0.25) AS p25, quantile_cont(d, 0.5) AS median,
       quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.9) AS p90, quantile_cont(d, 0.99) AS p99, max(d) AS max
FROM m GROUP BY measure
