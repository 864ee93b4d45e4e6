WITH d AS (SELECT * FROM {minutes_distribution_by_process} x),
o AS (
  SELECT COALESCE((SELECT max(non_round_pct) FROM {rounding_bias} r), 0.0) AS non_round,
         (SELECT max(tail_ratio) FROM d WHERE process = '(all)') AS tail,
         COALESCE((SELECT max(n) FROM d WHERE process <> '(all)'), 0) AS max_cases
)
SELECT 'non_round_pct' AS criterion, '> 10' AS threshold, CAST(non_round AS DOUBLE) AS value,
       CASE WHEN non_round > 10 THEN 'pass' ELSE 'fail' END AS result FROM o
UNION ALL
SELECT 'tail_ratio', '> 10 confirms log target and MAE', CAST(tail AS DOUBLE),
       CASE WHEN tail > 10 THEN 'pass' ELSE 'info' END FROM o
UNION ALL
SELECT 'max_process_cases', '>= 100', CAST(max_cases AS DOUBLE),
       CASE WHEN max_cases >= 100 THEN 'pass' ELSE 'fail' END FROM o
