SELECT pipeline, count(*) AS n_deals, count(*) FILTER (WHERE closed = 'Y') AS n_closed,
       count(*) FILTER (WHERE minutes_total > 0) AS n_with_time, sum(minutes_total) / 60 AS hours,
       100.0 * count(*) FILTER (WHERE closed = 'Y' AND minutes_total > 0) / count(*) AS pct_closed_with_time
FROM {deal_facts} f
GROUP BY pipeline
ORDER BY n_deals DESC, pipeline
