WITH pop AS (
  SELECT ln(1 + minutes_total) AS v FROM {deal_facts} f
  WHERE pipeline = 'Tax filings' AND closed = 'Y' AND minutes_total > 0
),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60 AS w FROM pop),
b AS (
  SELECT CASE WHEN s.w > 0 THEN least(CAST(floor((p.v - s.lo) / s.w) AS INTEGER), 59) ELSE 0 END AS bin,
         count(*) AS n
  FROM pop p CROSS JOIN s GROUP BY 1
),
grid AS (
  SELECT CAST(r.i AS INTEGER) AS bin, s.lo + r.i * s.w AS lower,
         CASE WHEN s.w > 0 THEN s.lo + (r.i + 1) * s.w ELSE s.hi END AS upper
  FROM range(60) r(i) CROSS JOIN s WHERE r.i = 0 OR s.w > 0
)
SELECT g.bin, g.lower, g.upper, COALESCE(b.n, 0) AS n FROM grid g LEFT JOIN b ON b.bin = g.bin
