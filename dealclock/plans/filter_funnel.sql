WITH f AS (SELECT * FROM {deal_facts} x),
k AS (
  SELECT count(*) AS k0,
         count(*) FILTER (WHERE pipeline = 'Tax filings') AS k1,
         count(*) FILTER (WHERE pipeline = 'Tax filings' AND closed = 'Y') AS k2,
         count(*) FILTER (WHERE pipeline = 'Tax filings' AND closed = 'Y' AND semantics = 'S') AS k3,
         count(*) FILTER (WHERE pipeline = 'Tax filings' AND closed = 'Y' AND semantics = 'S' AND minutes_total > 0) AS k4,
         count(*) FILTER (WHERE pipeline = 'Tax filings' AND closed = 'Y' AND semantics = 'S' AND minutes_total > 0
                          AND process IS NOT NULL AND trim(process) <> '') AS k5,
         count(*) FILTER (WHERE pipeline = 'Tax filings' AND closed = 'Y' AND semantics = 'S' AND minutes_total > 0
                          AND process IS NOT NULL AND trim(process) <> '' AND closed_on IS NOT NULL) AS k6
  FROM f
)
SELECT step, filter_name, b AS rows_before, b - a AS rows_dropped, a AS rows_after
FROM k, LATERAL (VALUES (1, 'pipeline', k0, k1), (2, 'closed', k1, k2), (3, 'won', k2, k3),
                        (4, 'has_time', k3, k4), (5, 'process', k4, k5), (6, 'close_date', k5, k6)) v(step, filter_name, b, a)
