WITH typed AS (
-- include: clean_actions
),
events AS (
    SELECT session_id, action_time,
           nullif(trim(regexp_replace(nfc_normalize(lower(search_keyword)), '\s+', ' ', 'g')), '') AS keyword,
           CAST(len(coalesce(order_category_ids, [])) + len(coalesce(order_product_ids, [])) > 0 AS BIGINT) AS orders,
           CAST(len(coalesce(pay_category_ids, [])) + len(coalesce(pay_product_ids, [])) > 0 AS BIGINT) AS payments
    FROM typed
    WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND action_time IS NOT NULL
),
searches AS (
    SELECT session_id, action_time, min(keyword) AS keyword
    FROM events WHERE keyword IS NOT NULL GROUP BY ALL
),
credited AS (
    SELECT s.keyword, e.orders, e.payments
    FROM (SELECT * FROM events WHERE orders + payments > 0) e
    ASOF LEFT JOIN searches s ON e.session_id = s.session_id AND e.action_time >= s.action_time
),
counted AS (
    SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count, 0 AS order_count, 0 AS payment_count
    FROM events WHERE keyword IS NOT NULL GROUP BY keyword
    UNION ALL
    SELECT keyword, 0, 0, sum(orders), sum(payments) FROM credited GROUP BY keyword
)
SELECT keyword, CAST(sum(search_count) AS BIGINT) AS search_count, CAST(sum(session_count) AS BIGINT) AS session_count,
       CAST(sum(order_count) AS BIGINT) AS order_count, CAST(sum(payment_count) AS BIGINT) AS payment_count
FROM counted GROUP BY keyword
