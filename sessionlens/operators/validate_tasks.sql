WITH
-- include: _decoded_tasks
SELECT task_id, reason FROM decoded_tasks WHERE NOT valid
