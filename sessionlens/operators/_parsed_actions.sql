parsed_actions AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS load_date,
        CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
             THEN CAST(try_strptime(regexp_replace(action_time, ' ([0-9]):', ' 0\1:'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
        END AS ts
    FROM visit_actions
)
