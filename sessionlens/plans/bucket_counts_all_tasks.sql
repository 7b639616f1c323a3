WITH
-- include: _task_counts
SELECT task_id, 'visit_length' AS dimension, bucket, session_count FROM (UNPIVOT (SELECT task_id, visit_length_1s_3s AS "1s_3s", visit_length_4s_6s AS "4s_6s", visit_length_7s_9s AS "7s_9s", visit_length_10s_30s AS "10s_30s", visit_length_30s_60s AS "30s_60s", visit_length_1m_3m AS "1m_3m", visit_length_3m_10m AS "3m_10m", visit_length_10m_30m AS "10m_30m", visit_length_30m AS "30m" FROM counts) ON COLUMNS(* EXCLUDE (task_id)) INTO NAME bucket VALUE session_count)
UNION ALL
SELECT task_id, 'step_length' AS dimension, bucket, session_count FROM (UNPIVOT (SELECT task_id, step_length_1_3 AS "1_3", step_length_4_6 AS "4_6", step_length_7_9 AS "7_9", step_length_10_30 AS "10_30", step_length_30_60 AS "30_60", step_length_60 AS "60" FROM counts) ON COLUMNS(* EXCLUDE (task_id)) INTO NAME bucket VALUE session_count)
