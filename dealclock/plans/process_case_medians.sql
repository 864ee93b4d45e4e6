SELECT process, count(*) AS n_cases, median(minutes_total) AS median_minutes
FROM {deal_facts} f
WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0 AND process IS NOT NULL
GROUP BY process
