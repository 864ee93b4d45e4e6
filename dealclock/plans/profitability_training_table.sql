WITH p AS (SELECT * FROM {company_month_profitability} x),
s AS (SELECT * FROM {company_month_spine} x)
SELECT s.company_id, s.month, c.company_type, c.office,
       CAST(date_diff('day', CAST(c.date_create AS DATE), s.month) AS INTEGER) AS days_since_created,
       s.hours, coalesce(p.cost, 0) AS cost, coalesce(p.overhead, 0) AS overhead, s.billed,
       coalesce(p.margin, 0) AS margin, coalesce(p.n_invoices, 0) AS n_invoices,
       coalesce(p.n_credit_notes, 0) AS n_credit_notes, v.hours_sd_6m, v.billed_slope_6m, l.long_ratio,
       n.margin_pct > 20 AS target_profitable,
       CASE WHEN s.month < DATE '2025-08-01' THEN 'train' WHEN s.month < DATE '2025-12-01' THEN 'validation'
            WHEN s.month < DATE '2026-07-01' THEN 'test' ELSE 'predict' END AS split
FROM s
LEFT JOIN p ON p.company_id = s.company_id AND p.month = s.month
LEFT JOIN p AS n ON n.company_id = s.company_id AND n.month = s.month + INTERVAL 1 MONTH
LEFT JOIN {hours_volatility_6m} v ON v.company_id = s.company_id AND v.month = s.month
LEFT JOIN {long_entry_ratio} l ON l.company_id = s.company_id AND l.month = s.month
LEFT JOIN companies c ON c.company_id = s.company_id
