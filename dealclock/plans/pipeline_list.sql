WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date_modify DESC) AS rn FROM crm_deals
  ) WHERE rn = 1
),
n AS (SELECT category_id, count(*) AS n FROM cur GROUP BY category_id)
SELECT COALESCE(c.category_id, n.category_id) AS category_id,
       COALESCE(c.name, '(cat ' || CAST(COALESCE(c.category_id, n.category_id) AS VARCHAR) || ')') AS pipeline,
       c.sort, COALESCE(n.n, 0) AS n_current_deals
FROM deal_categories c FULL OUTER JOIN n ON n.category_id = c.category_id
