WITH r AS (
  SELECT t.fiscal_quarter, f.period FROM {feature_table} t JOIN {deal_facts} f ON f.deal_id = t.deal_id
  WHERE f.period IN ('1T', '2T', '3T', '4T')
)
SELECT count(*) AS n_compared, count(*) FILTER (WHERE fiscal_quarter = period) AS n_agree,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE fiscal_quarter = period) / count(*) END
         AS agreement_pct
FROM r
