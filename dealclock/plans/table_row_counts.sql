SELECT 'crm_deals' AS table_name, true AS present, count(*) AS n_rows FROM crm_deals
UNION ALL
SELECT 'deal_categories' AS table_name, true AS present, count(*) AS n_rows FROM deal_categories
UNION ALL
SELECT 'deal_stages' AS table_name, true AS present, count(*) AS n_rows FROM deal_stages
UNION ALL
SELECT 'deal_fields' AS table_name, true AS present, count(*) AS n_rows FROM deal_fields
UNION ALL
SELECT 'field_enums' AS table_name, true AS present, count(*) AS n_rows FROM field_enums
UNION ALL
SELECT 'companies' AS table_name, true AS present, count(*) AS n_rows FROM companies
UNION ALL
SELECT 'task_links' AS table_name, true AS present, count(*) AS n_rows FROM task_links
UNION ALL
SELECT 'time_entries' AS table_name, true AS present, count(*) AS n_rows FROM time_entries
UNION ALL
SELECT 'employee_rates' AS table_name, true AS present, count(*) AS n_rows FROM employee_rates
UNION ALL
SELECT 'invoices' AS table_name, true AS present, count(*) AS n_rows FROM invoices
UNION ALL
SELECT 'expert_verdicts' AS table_name, true AS present, count(*) AS n_rows FROM expert_verdicts
