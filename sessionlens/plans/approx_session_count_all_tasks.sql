WITH
-- include: _task_counts
SELECT task_id, CAST(session_count AS DOUBLE) AS approx_session_count FROM counts
