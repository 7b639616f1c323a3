-- include: _decoded_tasks
, valid_tasks AS (SELECT * FROM decoded_tasks WHERE valid),
task_sessions AS (
    SELECT t.task_id, a.session_id,
-- include: _rollup_columns
    FROM valid_tasks t
    JOIN parsed_actions a ON a.load_date BETWEEN t.start_date AND t.end_date
    WHERE a.session_id IS NOT NULL AND a.user_id IS NOT NULL
    GROUP BY t.task_id, a.session_id
),
selected AS (
    SELECT s.*, u.age, u.professional, u.city, u.sex
    FROM task_sessions s
    JOIN user_profiles u ON u.user_id = s.user_id
    JOIN valid_tasks t ON t.task_id = s.task_id
    WHERE (t.start_age IS NULL OR t.end_age IS NULL OR coalesce(u.age BETWEEN t.start_age AND t.end_age, false))
      AND (t.professionals IS NULL OR coalesce(list_contains(t.professionals, u.professional), false))
      AND (t.cities IS NULL OR coalesce(list_contains(t.cities, u.city), false))
      AND (t.sexes IS NULL OR coalesce(list_contains(t.sexes, u.sex), false))
      AND (t.keywords IS NULL OR coalesce(list_has_any(s.search_keywords, t.keywords), false))
      AND (t.category_ids IS NULL OR coalesce(list_has_any(s.click_category_ids, t.category_ids), false))
),
counts AS (
    SELECT t.task_id,
        count(s.session_id) AS session_count,
        count(*) FILTER (WHERE s.visit_length BETWEEN 1 AND 3) AS visit_length_1s_3s,
        count(*) FILTER (WHERE s.visit_length BETWEEN 4 AND 6) AS visit_length_4s_6s,
        count(*) FILTER (WHERE s.visit_length BETWEEN 7 AND 9) AS visit_length_7s_9s,
        count(*) FILTER (WHERE s.visit_length BETWEEN 10 AND 30) AS visit_length_10s_30s,
        count(*) FILTER (WHERE s.visit_length BETWEEN 31 AND 60) AS visit_length_30s_60s,
        count(*) FILTER (WHERE s.visit_length BETWEEN 61 AND 180) AS visit_length_1m_3m,
        count(*) FILTER (WHERE s.visit_length BETWEEN 181 AND 600) AS visit_length_3m_10m,
        count(*) FILTER (WHERE s.visit_length BETWEEN 601 AND 1800) AS visit_length_10m_30m,
        count(*) FILTER (WHERE s.visit_length >= 1801) AS visit_length_30m,
        count(*) FILTER (WHERE s.step_length BETWEEN 1 AND 3) AS step_length_1_3,
        count(*) FILTER (WHERE s.step_length BETWEEN 4 AND 6) AS step_length_4_6,
        count(*) FILTER (WHERE s.step_length BETWEEN 7 AND 9) AS step_length_7_9,
        count(*) FILTER (WHERE s.step_length BETWEEN 10 AND 30) AS step_length_10_30,
        count(*) FILTER (WHERE s.step_length BETWEEN 31 AND 60) AS step_length_30_60,
        count(*) FILTER (WHERE s.step_length >= 61) AS step_length_60
    FROM valid_tasks t LEFT JOIN selected s ON s.task_id = t.task_id
    GROUP BY t.task_id
),
ratios AS (
    SELECT task_id, session_count,
-- include: _ratio_columns
    FROM counts
),
first_task AS (SELECT min(task_id) AS task_id FROM valid_tasks)
