WITH
-- include: _sessions
SELECT strftime(start_time, '%Y-%m-%d_%H') AS date_hour, count(*) AS session_count
FROM sessions
WHERE start_time IS NOT NULL
GROUP BY 1
