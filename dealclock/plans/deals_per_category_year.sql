WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date_modify DESC) AS rn FROM crm_deals)
  WHERE rn = 1
)
SELECT d.category_id, COALESCE(c.name, '(cat ' || CAST(d.category_id AS VARCHAR) || ')') AS pipeline,
       CAST(year(d.date_create) AS INTEGER) AS year, count(*) AS n_deals,
       count(*) FILTER (WHERE d.closed = 'Y') AS n_closed,
       100.0 * count(*) FILTER (WHERE d.closed = 'Y') / count(*) AS pct_closed
FROM cur d LEFT JOIN deal_categories c ON c.category_id = d.category_id
GROUP BY 1, 2, 3
