WITH d AS (SELECT COALESCE(sum(minutes_total), 0) / 60 AS deal_hours FROM {deal_facts} f),
u AS (SELECT COALESCE(sum(hours), 0.0) AS unlinked_hours FROM {unlinked_hours_monthly} m)
SELECT deal_hours, unlinked_hours,
       CASE WHEN deal_hours + unlinked_hours <> 0 THEN 100 * unlinked_hours / (deal_hours + unlinked_hours) END
         AS unlinked_pct
FROM d, u
