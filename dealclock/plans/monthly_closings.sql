SELECT CAST(date_trunc('month', closed_on) AS DATE) AS month, count(*) AS n_deals, sum(minutes_total) / 60 AS hours
FROM {deal_facts} f
WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0 AND closed_on IS NOT NULL
GROUP BY 1
