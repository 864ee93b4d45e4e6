SELECT CAST(year(created_on) AS INTEGER) AS year, count(*) AS n_deals,
       count(*) FILTER (WHERE closed = 'Y') AS n_closed, count(*) FILTER (WHERE minutes_total > 0) AS n_with_time,
       sum(minutes_total) / 60 AS hours, 100.0 * count(*) FILTER (WHERE minutes_total > 0) / count(*) AS pct_with_time
FROM {deal_facts} f WHERE pipeline = 'Tax filings' GROUP BY 1
