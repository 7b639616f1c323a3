-- include: _sessions
, enriched AS (
    SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.end_time,
           s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
    FROM sessions s JOIN user_profiles u ON s.user_id = u.user_id
)
