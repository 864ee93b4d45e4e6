WITH f AS (SELECT * FROM {feature_table} x),
t AS (SELECT deal_id, process, minutes_total, CAST(date_trunc('quarter', created_on) AS DATE) AS q FROM f WHERE close_year >= 2026),
e AS (SELECT d.q, f.process, f.minutes_total FROM f JOIN (SELECT DISTINCT q FROM t) d ON f.closed_on < d.q),
own AS (
  SELECT q, process, quantile_cont(minutes_total, 0.1) AS lo, quantile_cont(minutes_total, 0.9) AS hi
  FROM e GROUP BY q, process HAVING count(*) >= 30
),
every AS (SELECT q, quantile_cont(minutes_total, 0.1) AS lo, quantile_cont(minutes_total, 0.9) AS hi FROM e GROUP BY q),
r AS (
  SELECT t.deal_id, year(t.q) || 'Q' || quarter(t.q) AS campaign, t.minutes_total,
         coalesce(own.lo, every.lo) AS q10_min, coalesce(own.hi, every.hi) AS q90_min
  FROM t LEFT JOIN own ON own.q = t.q AND own.process = t.process LEFT JOIN every ON every.q = t.q
)
SELECT *, minutes_total BETWEEN q10_min AND q90_min AS inside,
       avg(CASE WHEN minutes_total BETWEEN q10_min AND q90_min THEN 100.0 WHEN q10_min IS NOT NULL THEN 0.0 END)
         OVER (PARTITION BY campaign) AS coverage_pct
FROM r
