SELECT closed, COALESCE(semantics, '(in progress)') AS outcome, count(*) AS n_deals,
       count(*) FILTER (WHERE minutes_total > 0) AS n_with_time,
       100.0 * count(*) / sum(count(*)) OVER () AS pct_of_all
FROM {deal_facts} f WHERE pipeline = 'Tax filings' GROUP BY 1, 2
