WITH ids AS (
    SELECT click_category_id AS category_id, 'click' AS kind FROM visit_actions WHERE click_category_id IS NOT NULL
    UNION ALL
    SELECT CAST(x AS BIGINT), 'order' FROM (
        SELECT unnest(list_filter(list_transform(string_split(order_category_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                  lambda x: x <> '' AND regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS x
        FROM visit_actions WHERE order_category_ids IS NOT NULL AND order_category_ids <> '')
    UNION ALL
    SELECT CAST(x AS BIGINT), 'pay' FROM (
        SELECT unnest(list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                  lambda x: x <> '' AND regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS x
        FROM visit_actions WHERE pay_category_ids IS NOT NULL AND pay_category_ids <> '')
),
counts AS (
    SELECT category_id,
           count(*) FILTER (WHERE kind = 'click') AS click_count,
           count(*) FILTER (WHERE kind = 'order') AS order_count,
           count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM ids GROUP BY category_id
)
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM counts
ORDER BY rank
LIMIT 10
