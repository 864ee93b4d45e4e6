WITH t AS (
  SELECT deal_id, company_id, created_on, CASE WHEN close_year <= 2025 THEN 'train' ELSE 'test' END AS split
  FROM {feature_table} x
)
SELECT deal_id, split, count(*) OVER (PARTITION BY split, created_on) AS deals_same_day,
       CASE WHEN company_id IS NOT NULL THEN count(*) OVER (PARTITION BY split, company_id, created_on) END
         AS deals_same_customer_day
FROM t
