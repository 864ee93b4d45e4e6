SELECT field_id, split_part(value, '_', 1) AS prefix, count(*) AS n_links, count(DISTINCT task_id) AS n_tasks
FROM task_links GROUP BY 1, 2
