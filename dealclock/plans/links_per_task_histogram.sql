SELECT n_links, count(*) AS n_tasks FROM (
  SELECT task_id, count(*) AS n_links FROM task_links WHERE starts_with(value, 'D_') GROUP BY task_id
) GROUP BY n_links
