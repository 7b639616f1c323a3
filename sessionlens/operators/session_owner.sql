WITH
-- include: _sessions
SELECT session_id, user_id
FROM sessions
