WITH
-- include: _task_counts
, day_counts AS (
    SELECT task_id, CAST(start_time AS DATE) AS day, count(*) AS session_count,
        count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS visit_length_1s_3s,
        count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS visit_length_4s_6s,
        count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS visit_length_7s_9s,
        count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS visit_length_10s_30s,
        count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS visit_length_30s_60s,
        count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS visit_length_1m_3m,
        count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS visit_length_3m_10m,
        count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS visit_length_10m_30m,
        count(*) FILTER (WHERE visit_length >= 1801) AS visit_length_30m,
        count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS step_length_1_3,
        count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS step_length_4_6,
        count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS step_length_7_9,
        count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS step_length_10_30,
        count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS step_length_30_60,
        count(*) FILTER (WHERE step_length >= 61) AS step_length_60
    FROM selected
    GROUP BY task_id, CAST(start_time AS DATE)
)
SELECT task_id, day, session_count,
       CAST((200 * visit_length_1s_3s + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_1s_3s_ratio,
       CAST((200 * visit_length_4s_6s + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_4s_6s_ratio,
       CAST((200 * visit_length_7s_9s + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_7s_9s_ratio,
       CAST((200 * visit_length_10s_30s + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_10s_30s_ratio,
       CAST((200 * visit_length_30s_60s + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_30s_60s_ratio,
       CAST((200 * visit_length_1m_3m + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_1m_3m_ratio,
       CAST((200 * visit_length_3m_10m + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_3m_10m_ratio,
       CAST((200 * visit_length_10m_30m + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_10m_30m_ratio,
       CAST((200 * visit_length_30m + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS visit_length_30m_ratio,
       CAST((200 * step_length_1_3 + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS step_length_1_3_ratio,
       CAST((200 * step_length_4_6 + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS step_length_4_6_ratio,
       CAST((200 * step_length_7_9 + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS step_length_7_9_ratio,
       CAST((200 * step_length_10_30 + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS step_length_10_30_ratio,
       CAST((200 * step_length_30_60 + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS step_length_30_60_ratio,
       CAST((200 * step_length_60 + session_count) // (2 * nullif(session_count, 0)) AS DOUBLE) / 100 AS step_length_60_ratio
FROM day_counts
