WITH members AS (
    SELECT DISTINCT task_id, session_id FROM (
-- include: task_session_membership
    )
),
sizes AS (
    SELECT task_id, count(*) AS size FROM members GROUP BY task_id
),
pairs AS (
    SELECT a.task_id AS task_a, b.task_id AS task_b, count(*) AS common_sessions
    FROM members a JOIN members b ON a.session_id = b.session_id AND a.task_id < b.task_id
    GROUP BY ALL
)
SELECT task_a, task_b, a.size AS sessions_a, b.size AS sessions_b, common_sessions,
       common_sessions / (a.size + b.size - common_sessions) AS similarity
FROM pairs JOIN sizes a ON task_a = a.task_id JOIN sizes b ON task_b = b.task_id
