WITH
-- include: _sessions
, ranked AS (
    SELECT session_id, strftime(start_time, '%Y-%m-%d_%H') AS date_hour,
           row_number() OVER (PARTITION BY date_trunc('hour', start_time) ORDER BY sha256(session_id)) AS place,
           count(*) OVER (PARTITION BY date_trunc('hour', start_time)) AS n
    FROM sessions WHERE start_time IS NOT NULL
)
SELECT r.date_hour, a.*
FROM ranked r JOIN visit_actions a ON a.session_id = r.session_id AND a.user_id IS NOT NULL
WHERE r.place <= (r.n + 99) // 100
