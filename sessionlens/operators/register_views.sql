SELECT 'user_visit_action' AS view_name, count(*) AS row_count FROM visit_actions
UNION ALL
SELECT 'user_info' AS view_name, count(*) AS row_count FROM user_profiles
