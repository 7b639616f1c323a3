WITH
-- include: _task_counts
SELECT bucket, session_count FROM (UNPIVOT (SELECT step_length_1_3 AS "1_3", step_length_4_6 AS "4_6", step_length_7_9 AS "7_9", step_length_10_30 AS "10_30", step_length_30_60 AS "30_60", step_length_60 AS "60" FROM counts WHERE task_id = (SELECT task_id FROM first_task)) ON COLUMNS(*) INTO NAME bucket VALUE session_count)
