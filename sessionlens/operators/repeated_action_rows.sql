SELECT date, count(*) AS row_count,
       count(DISTINCT {'user_id': user_id, 'session_id': session_id, 'page_id': page_id, 'action_time': action_time,
                       'search_keyword': search_keyword, 'click_category_id': click_category_id,
                       'click_product_id': click_product_id, 'order_category_ids': order_category_ids,
                       'order_product_ids': order_product_ids, 'pay_category_ids': pay_category_ids,
                       'pay_product_ids': pay_product_ids}) AS distinct_row_count
FROM visit_actions
GROUP BY date
