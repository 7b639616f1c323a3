WITH
-- include: _task_counts
SELECT bucket, session_count FROM (UNPIVOT (SELECT visit_length_1s_3s AS "1s_3s", visit_length_4s_6s AS "4s_6s", visit_length_7s_9s AS "7s_9s", visit_length_10s_30s AS "10s_30s", visit_length_30s_60s AS "30s_60s", visit_length_1m_3m AS "1m_3m", visit_length_3m_10m AS "3m_10m", visit_length_10m_30m AS "10m_30m", visit_length_30m AS "30m" FROM counts WHERE task_id = (SELECT task_id FROM first_task)) ON COLUMNS(*) INTO NAME bucket VALUE session_count)
