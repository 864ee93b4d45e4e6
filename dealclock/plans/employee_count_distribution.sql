WITH d AS (
  SELECT n_employees, count(*) AS n_deals FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0
  GROUP BY n_employees
)
SELECT n_employees, n_deals, n_deals * 100.0 / sum(n_deals) OVER () AS pct_of_deals FROM d
