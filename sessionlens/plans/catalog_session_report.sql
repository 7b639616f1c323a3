WITH usable AS (
-- include: actions_ingest
),
parsed_actions AS (SELECT *, date AS load_date, action_time AS ts FROM usable),
-- include: _counts_of_parsed_actions
SELECT * FROM ratios
