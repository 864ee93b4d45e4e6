WITH g AS (
  SELECT *, (pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0) AS _t FROM {deal_facts} f
)
SELECT 'deal_id' AS column_name, 100 * avg(CASE WHEN deal_id IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN deal_id IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'category_id' AS column_name, 100 * avg(CASE WHEN category_id IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN category_id IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'pipeline' AS column_name, 100 * avg(CASE WHEN pipeline IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN pipeline IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'stage_id' AS column_name, 100 * avg(CASE WHEN stage_id IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN stage_id IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'stage' AS column_name, 100 * avg(CASE WHEN stage IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN stage IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'semantics' AS column_name, 100 * avg(CASE WHEN semantics IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN semantics IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'closed' AS column_name, 100 * avg(CASE WHEN closed IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN closed IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'company_id' AS column_name, 100 * avg(CASE WHEN company_id IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN company_id IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'owner_id' AS column_name, 100 * avg(CASE WHEN owner_id IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN owner_id IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'process' AS column_name, 100 * avg(CASE WHEN process IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN process IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'fiscal_year' AS column_name, 100 * avg(CASE WHEN fiscal_year IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN fiscal_year IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'period' AS column_name, 100 * avg(CASE WHEN period IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN period IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'filing_type' AS column_name, 100 * avg(CASE WHEN filing_type IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN filing_type IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'created_on' AS column_name, 100 * avg(CASE WHEN created_on IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN created_on IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'closed_on' AS column_name, 100 * avg(CASE WHEN closed_on IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN closed_on IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'customer_age_days' AS column_name, 100 * avg(CASE WHEN customer_age_days IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN customer_age_days IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'n_tasks' AS column_name, 100 * avg(CASE WHEN n_tasks IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN n_tasks IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'n_entries' AS column_name, 100 * avg(CASE WHEN n_entries IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN n_entries IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'n_employees' AS column_name, 100 * avg(CASE WHEN n_employees IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN n_employees IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'minutes_total' AS column_name, 100 * avg(CASE WHEN minutes_total IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN minutes_total IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'minutes_max_entry' AS column_name, 100 * avg(CASE WHEN minutes_max_entry IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN minutes_max_entry IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'first_entry_on' AS column_name, 100 * avg(CASE WHEN first_entry_on IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN first_entry_on IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
UNION ALL
SELECT 'last_entry_on' AS column_name, 100 * avg(CASE WHEN last_entry_on IS NULL THEN 1.0 ELSE 0.0 END) AS pct_null_all,
       100 * avg(CASE WHEN _t THEN CASE WHEN last_entry_on IS NULL THEN 1.0 ELSE 0.0 END END) AS pct_null_target FROM g
