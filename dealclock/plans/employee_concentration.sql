WITH tgt AS (
  SELECT deal_id, n_employees FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0
),
e AS (SELECT * FROM {linked_time_entries} x WHERE deal_id IN (SELECT deal_id FROM tgt)),
s AS (SELECT count(*) AS n_target, 100.0 * avg(CASE WHEN n_employees > 1 THEN 1.0 ELSE 0.0 END) AS multi FROM tgt)
SELECT user_id, count(DISTINCT deal_id) AS n_deals, CAST(sum(seconds) AS DOUBLE) / 3600 AS hours,
       100.0 * count(DISTINCT deal_id) / (SELECT n_target FROM s) AS pct_of_deals,
       count(DISTINCT deal_id) < 30 AS few_deals, (SELECT multi FROM s) AS multi_employee_pct
FROM e GROUP BY user_id
