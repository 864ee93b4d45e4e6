WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY date_modify DESC) AS rn FROM crm_deals)
  WHERE rn = 1
),
st AS (
  SELECT entity_id, status_id, name, semantics,
         CASE WHEN entity_id = 'DEAL_STAGE' THEN CAST(0 AS BIGINT)
              ELSE try_cast(regexp_extract(entity_id, '^DEAL_STAGE_([0-9]+)$', 1) AS BIGINT) END AS category_id
  FROM deal_stages
)
SELECT st.entity_id, st.status_id, st.name, st.semantics, st.category_id,
       (SELECT count(*) FROM cur d WHERE d.category_id = st.category_id AND d.stage_id = st.status_id) AS n_current_deals
FROM st
