WITH
-- include: _enriched
SELECT session_id, user_id, search_keywords, click_category_ids, age, professional, city, sex FROM enriched
