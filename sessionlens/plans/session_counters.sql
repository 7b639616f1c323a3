WITH
-- include: _task_counts
SELECT * FROM counts WHERE task_id = (SELECT task_id FROM first_task)
