WITH comp AS (
  SELECT tax_norm, min(company_id) AS company_id FROM (
    SELECT NULLIF(upper(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g')), '') AS tax_norm, company_id FROM companies
  ) WHERE tax_norm IS NOT NULL GROUP BY 1
),
inv AS (
  SELECT DISTINCT invoice_id, NULLIF(upper(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g')), '') AS tax_norm
  FROM invoices
)
SELECT inv.invoice_id, inv.tax_norm, comp.company_id, comp.company_id IS NOT NULL AS matched
FROM inv LEFT JOIN comp ON comp.tax_norm = inv.tax_norm
