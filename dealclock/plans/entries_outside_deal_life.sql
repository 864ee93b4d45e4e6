SELECT e.entry_id, e.deal_id, e.work_date,
       CASE WHEN e.work_date < f.created_on THEN 'before' ELSE 'after' END AS side,
       CAST(CASE WHEN e.work_date < f.created_on THEN date_diff('day', e.work_date, f.created_on)
                 ELSE date_diff('day', f.closed_on, e.work_date) END AS INTEGER) AS days_out
FROM {linked_time_entries} e JOIN {deal_facts} f ON f.deal_id = e.deal_id
WHERE e.work_date < f.created_on OR (f.closed_on IS NOT NULL AND e.work_date > f.closed_on)
