WITH
-- include: _sessions
SELECT session_id, search_keywords
FROM sessions
