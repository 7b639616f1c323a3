-- include: _parsed_actions
, sessions AS (
    SELECT session_id,
-- include: _rollup_columns
    FROM parsed_actions
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY session_id
)
