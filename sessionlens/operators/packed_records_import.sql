WITH items AS (
    SELECT record_id, exported_at,
           list_transform(list_filter(string_split(packed, '|'), lambda x: strpos(x, '=') > 0),
                          lambda x: {'k': split_part(x, '=', 1), 'v': x[strpos(x, '=') + 1:]}) AS kv
    FROM packed_sessions
)
SELECT record_id, exported_at,
       list_filter(kv, lambda e: e.k = 'sessionid')[1].v AS session_id,
       list_filter(kv, lambda e: e.k = 'searchKeywords')[1].v AS search_keywords,
       list_filter(kv, lambda e: e.k = 'clickCategoryIds')[1].v AS click_category_ids,
       list_filter(kv, lambda e: e.k = 'visitLength')[1].v AS visit_length,
       list_filter(kv, lambda e: e.k = 'stepLength')[1].v AS step_length,
       list_filter(kv, lambda e: e.k = 'age')[1].v AS age,
       list_filter(kv, lambda e: e.k = 'professional')[1].v AS professional,
       list_filter(kv, lambda e: e.k = 'city')[1].v AS city,
       list_filter(kv, lambda e: e.k = 'sex')[1].v AS sex
FROM items
