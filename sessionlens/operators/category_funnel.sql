WITH typed AS (
-- include: clean_actions
),
rows AS (
    SELECT * FROM typed WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND action_time IS NOT NULL
),
clicks AS (
    SELECT session_id, click_category_id AS category_id, min(action_time) AS at
    FROM rows WHERE click_category_id IS NOT NULL GROUP BY ALL
),
orders AS (
    SELECT c.session_id, c.category_id, min(r.action_time) AS at
    FROM clicks c JOIN rows r ON r.session_id = c.session_id AND r.action_time >= c.at AND list_contains(r.order_category_ids, c.category_id)
    GROUP BY ALL
),
payments AS (
    SELECT DISTINCT o.session_id, o.category_id
    FROM orders o JOIN rows r ON r.session_id = o.session_id AND r.action_time >= o.at AND list_contains(r.pay_category_ids, o.category_id)
)
SELECT c.category_id, count(*) AS clicked_sessions, count(o.at) AS ordered_sessions, count(p.session_id) AS paid_sessions,
       count(o.at) / count(*) AS order_rate, count(p.session_id) / nullif(count(o.at), 0) AS pay_rate
FROM clicks c LEFT JOIN orders o USING (session_id, category_id) LEFT JOIN payments p USING (session_id, category_id)
GROUP BY c.category_id
