WITH
-- include: _parsed_actions
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM parsed_actions
WHERE ts > TIMESTAMP '2026-03-15 12:00:00'
