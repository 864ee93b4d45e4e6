SELECT close_year, CASE WHEN close_year <= 2025 THEN 'train' ELSE 'test' END AS split, count(*) AS n_deals,
       median(minutes_total) AS median_minutes, count(DISTINCT company_id) AS n_customers
FROM {feature_table} t GROUP BY close_year
