SELECT DISTINCT entry_id, task_id, user_id, seconds, created_date, logged_at,
       CAST(date_trunc('month', created_date) AS DATE) AS work_month, seconds / 3600.0 AS hours,
       logged_at > created_date + INTERVAL 1 DAY AS is_late
FROM time_entries
WHERE seconds > 0 AND task_id IN (SELECT task_id FROM task_links)
