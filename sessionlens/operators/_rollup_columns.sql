        min({'no_time': ts IS NULL, 'ts': coalesce(ts, TIMESTAMP '9999-12-31 00:00:00'), 'uid': user_id}).uid AS user_id,
        list_sort(list_distinct(list(nullif(search_keyword, '')))) AS search_keywords,
        list_sort(list_distinct(list(click_category_id))) AS click_category_ids,
        min(ts) AS start_time,
        max(ts) AS end_time,
        date_diff('second', min(ts), max(ts)) AS visit_length,
        count(*) AS step_length
