WITH
-- include: _task_counts
SELECT task_id, session_id, user_id, search_keywords, click_category_ids, start_time, end_time, visit_length, step_length, age, professional, city, sex FROM selected WHERE task_id = (SELECT task_id FROM first_task)
