WITH
-- include: _parsed_actions
, distinct_actions AS (
    SELECT DISTINCT * FROM parsed_actions WHERE user_id IS NOT NULL AND ts <> TIMESTAMP '1970-01-01 00:00:00'
),
counted AS (
    SELECT user_id, ts, count(*) OVER (
        PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
    FROM distinct_actions
)
SELECT user_id, count(*) AS action_count, max(n) AS peak_actions, arg_min(ts, {'fewer': -n, 'ts': ts}) AS peak_start
FROM counted GROUP BY user_id
