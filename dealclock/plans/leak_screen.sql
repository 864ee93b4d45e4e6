WITH tr AS (SELECT * FROM {feature_table} x WHERE close_year <= 2025),
num AS (
  SELECT 'fiscal_year' AS feature, corr(CAST(fiscal_year AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE fiscal_year IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'customer_age_days' AS feature, corr(CAST(customer_age_days AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE customer_age_days IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'prior_customer_deals' AS feature, corr(CAST(prior_customer_deals AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE prior_customer_deals IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'customer_median_hist' AS feature, corr(CAST(customer_median_hist AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE customer_median_hist IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'process_median_hist' AS feature, corr(CAST(process_median_hist AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE process_median_hist IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'campaign_count' AS feature, corr(CAST(campaign_count AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE campaign_count IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'first_time_customer_process' AS feature, corr(CAST(first_time_customer_process AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE first_time_customer_process IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
  UNION ALL
  SELECT 'n_employees' AS feature, corr(CAST(n_employees AS DOUBLE), y_log) AS r,
         count(*) FILTER (WHERE n_employees IS NOT NULL AND y_log IS NOT NULL) AS n FROM tr
),
tot AS (SELECT avg(y_log) AS m FROM tr),
sst AS (SELECT sum((y_log - (SELECT m FROM tot)) * (y_log - (SELECT m FROM tot))) AS ss FROM tr),
per_cat AS (
  SELECT feature, c, count(*) AS n, avg(y_log) AS m FROM (
    SELECT 'process' AS feature, CAST(process AS VARCHAR) AS c, y_log FROM tr
    UNION ALL
    SELECT 'fiscal_quarter' AS feature, CAST(fiscal_quarter AS VARCHAR) AS c, y_log FROM tr
    UNION ALL
    SELECT 'creation_month' AS feature, CAST(creation_month AS VARCHAR) AS c, y_log FROM tr
    UNION ALL
    SELECT 'owner_group' AS feature, CAST(owner_group AS VARCHAR) AS c, y_log FROM tr
  ) GROUP BY feature, c
),
scores AS (
  SELECT feature, 'numeric' AS kind,
         CASE WHEN n <= 2 OR r IS NULL OR isnan(r) THEN 0.0 ELSE abs(r) END AS score FROM num
  UNION ALL
  SELECT feature, 'categorical',
         CASE WHEN (SELECT ss FROM sst) > 0
              THEN sqrt(sum(n * (m - (SELECT m FROM tot)) * (m - (SELECT m FROM tot))) / (SELECT ss FROM sst))
              ELSE 0.0 END
  FROM per_cat GROUP BY feature
)
SELECT feature, kind, score, score > 0.95 AS suspect FROM scores
