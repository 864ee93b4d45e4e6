WITH s AS (SELECT *, CAST(year(month) * 12 + month(month) AS DOUBLE) AS idx FROM {company_month_spine} x)
SELECT company_id, month,
       CASE WHEN count(*) OVER w >= 2 THEN stddev_samp(hours) OVER w END AS hours_sd_6m,
       CASE WHEN count(*) OVER w >= 2 THEN regr_slope(billed, idx) OVER w END AS billed_slope_6m,
       CAST(count(*) OVER w AS INTEGER) AS n_months
FROM s
WINDOW w AS (PARTITION BY company_id ORDER BY month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
