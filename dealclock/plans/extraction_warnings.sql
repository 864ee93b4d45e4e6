WITH f AS (SELECT * FROM {deal_facts} x),
c AS (
  SELECT count(*) AS base,
         count(*) FILTER (WHERE stage IS NULL) AS stage_unresolved,
         count(*) FILTER (WHERE process IS NULL) AS process_missing,
         count(*) FILTER (WHERE fiscal_year IS NULL) AS year_missing,
         count(*) FILTER (WHERE minutes_total > 480) AS over_480_min,
         count(*) FILTER (WHERE closed = 'Y' AND minutes_total = 0) AS closed_zero_time
  FROM f
)
SELECT w AS warning, n, base, CASE WHEN base > 0 THEN 100.0 * n / base END AS pct
FROM c, LATERAL (VALUES ('stage_unresolved', stage_unresolved), ('process_missing', process_missing),
                        ('year_missing', year_missing), ('over_480_min', over_480_min),
                        ('closed_zero_time', closed_zero_time)) v(w, n)
