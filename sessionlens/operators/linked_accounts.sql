WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id FROM visit_actions WHERE session_id IS NOT NULL AND user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM seen a JOIN seen b ON a.session_id = b.session_id
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
