WITH
-- include: _task_counts
SELECT task_id, session_id, user_id, visit_length, step_length FROM selected
