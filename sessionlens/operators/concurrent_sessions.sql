WITH
-- include: _parsed_actions
, spans AS (
    SELECT min(ts) AS first, max(ts) AS last FROM parsed_actions
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND ts <> TIMESTAMP '1970-01-01 00:00:00'
    GROUP BY session_id
),
moments AS (
    SELECT first AS t FROM spans UNION SELECT date_trunc('hour', first) FROM spans
),
open AS (
    SELECT t, count(*) AS n FROM moments JOIN spans ON t >= first AND t <= last GROUP BY t
)
SELECT strftime(t, '%Y-%m-%d_%H') AS date_hour, max(n) AS peak_sessions, arg_min(t, {'fewer': -n, 't': t}) AS peak_time
FROM open GROUP BY 1
