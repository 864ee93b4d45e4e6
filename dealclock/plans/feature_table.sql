WITH pop AS (
  SELECT deal_id, company_id, owner_id, process, try_cast(trim(fiscal_year) AS DOUBLE) AS fiscal_year,
         created_on, closed_on, minutes_total, customer_age_days, n_employees,
         CAST(quarter(created_on - INTERVAL 1 MONTH) AS VARCHAR) || 'T' AS fiscal_quarter
  FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND semantics = 'S' AND minutes_total > 0
    AND process IS NOT NULL AND trim(process) <> '' AND closed_on IS NOT NULL
)
SELECT p.deal_id, p.company_id, p.created_on, p.closed_on, CAST(year(p.closed_on) AS INTEGER) AS close_year,
       p.minutes_total, ln(1 + p.minutes_total) AS y_log, p.process, p.fiscal_year, p.fiscal_quarter,
       CAST(month(p.created_on) AS VARCHAR) AS creation_month, p.customer_age_days,
       CAST((SELECT count(*) FROM pop h WHERE h.company_id = p.company_id AND h.closed_on < p.created_on) AS DOUBLE)
         AS prior_customer_deals,
       (SELECT median(h.minutes_total) FROM pop h WHERE h.company_id = p.company_id AND h.closed_on < p.created_on)
         AS customer_median_hist,
       (SELECT median(h.minutes_total) FROM pop h WHERE h.process = p.process AND h.closed_on < p.created_on)
         AS process_median_hist,
       (SELECT count(*) FROM pop h WHERE h.process = p.process AND h.fiscal_year IS NOT DISTINCT FROM p.fiscal_year
          AND h.fiscal_quarter = p.fiscal_quarter AND h.created_on <= p.created_on) AS campaign_count,
       CASE WHEN (SELECT count(*) FROM pop h WHERE h.company_id = p.company_id AND h.process = p.process
                    AND h.closed_on < p.created_on) = 0 THEN 1.0 ELSE 0.0 END AS first_time_customer_process,
       CASE WHEN (SELECT count(*) FROM pop h WHERE h.owner_id = p.owner_id) < 30 THEN 'OTROS'
            ELSE CAST(p.owner_id AS VARCHAR) END AS owner_group,
       p.n_employees
FROM pop p
