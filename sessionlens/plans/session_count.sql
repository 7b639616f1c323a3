WITH
-- include: _task_counts
SELECT task_id, session_count FROM counts WHERE task_id = (SELECT task_id FROM first_task)
