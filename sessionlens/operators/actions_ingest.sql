WITH
-- include: _parsed_actions
SELECT load_date AS date, user_id, session_id, page_id, ts AS action_time, nullif(search_keyword, '') AS search_keyword,
       click_category_id, click_product_id,
       CASE WHEN order_category_ids IS NULL OR order_category_ids = '' THEN NULL ELSE list_transform(list_filter(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) END AS order_category_ids,
       CASE WHEN order_product_ids IS NULL OR order_product_ids = '' THEN NULL ELSE list_transform(list_filter(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) END AS order_product_ids,
       CASE WHEN pay_category_ids IS NULL OR pay_category_ids = '' THEN NULL ELSE list_transform(list_filter(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) END AS pay_category_ids,
       CASE WHEN pay_product_ids IS NULL OR pay_product_ids = '' THEN NULL ELSE list_transform(list_filter(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL), lambda x: CAST(x AS BIGINT)) END AS pay_product_ids
FROM parsed_actions
WHERE load_date IS NOT NULL AND session_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
  AND NOT (coalesce(len(list_filter(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0, false) OR coalesce(len(list_filter(list_filter(list_transform(string_split(order_product_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0, false) OR coalesce(len(list_filter(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0, false) OR coalesce(len(list_filter(list_filter(list_transform(string_split(pay_product_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))) > 0, false))
