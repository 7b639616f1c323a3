WITH
-- include: _sessions
SELECT session_id, user_id, step_length
FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.user_id = s.user_id)
