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
