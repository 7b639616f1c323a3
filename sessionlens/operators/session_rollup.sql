WITH
-- include: _sessions
SELECT session_id, user_id, search_keywords, click_category_ids, start_time, end_time, visit_length, step_length
FROM sessions
