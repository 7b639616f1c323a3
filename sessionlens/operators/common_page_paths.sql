WITH
-- include: _parsed_actions
, moments AS (
    SELECT DISTINCT session_id, ts, page_id FROM parsed_actions
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS previous FROM moments
),
visits AS (
    SELECT session_id, page_id AS a, lead(page_id) OVER w AS b, lead(page_id, 2) OVER w AS c, lead(page_id, 3) OVER w AS d
    FROM marked WHERE previous IS DISTINCT FROM page_id
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id)
),
paths AS (
    SELECT session_id, [a, b] AS pages FROM visits WHERE b IS NOT NULL
    UNION SELECT session_id, [a, b, c] FROM visits WHERE c IS NOT NULL
    UNION SELECT session_id, [a, b, c, d] FROM visits WHERE d IS NOT NULL
),
ranked AS (
    SELECT CAST(len(pages) AS INTEGER) AS path_length, pages, count(*) AS session_count,
           CAST(row_number() OVER (PARTITION BY len(pages) ORDER BY count(*) DESC, pages) AS INTEGER) AS rank
    FROM paths GROUP BY pages
)
SELECT path_length, rank, pages, session_count FROM ranked WHERE rank <= 20
