WITH
-- include: _parsed_actions
SELECT session_id,
       list_sort(list_distinct(list(user_id))) AS user_ids,
       min({'no_time': ts IS NULL, 'ts': coalesce(ts, TIMESTAMP '9999-12-31 00:00:00'), 'uid': user_id}).uid AS owner_user_id,
       count(*) AS step_length
FROM parsed_actions
WHERE session_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY session_id
HAVING count(DISTINCT user_id) >= 2
