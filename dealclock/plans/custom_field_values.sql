WITH used AS (
  SELECT 411 AS user_field_id, uf_process AS enum_id FROM deal_fields
  UNION ALL SELECT 412, uf_fiscal_year FROM deal_fields
  UNION ALL SELECT 413, uf_period FROM deal_fields
  UNION ALL SELECT 414, uf_filing FROM deal_fields
),
cnt AS (SELECT user_field_id, enum_id, count(*) AS n FROM used WHERE enum_id IS NOT NULL GROUP BY 1, 2)
SELECT e.user_field_id, e.enum_id, e.value, e.sort,
       count(*) OVER (PARTITION BY e.user_field_id) AS n_values_in_field, COALESCE(c.n, 0) AS n_deals
FROM field_enums e LEFT JOIN cnt c ON c.user_field_id = e.user_field_id AND c.enum_id = e.enum_id
