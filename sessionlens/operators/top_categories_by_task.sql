WITH
-- include: _task_counts
, pairs AS (
    SELECT DISTINCT s.task_id, s.session_id, t.start_date, t.end_date
    FROM selected s JOIN valid_tasks t ON t.task_id = s.task_id
),
events AS (
    SELECT p.task_id, a.click_category_id AS category_id, 'click' AS kind
    FROM pairs p JOIN parsed_actions a ON a.session_id = p.session_id AND a.load_date BETWEEN p.start_date AND p.end_date
    WHERE a.user_id IS NOT NULL AND a.click_category_id IS NOT NULL
    UNION ALL
    SELECT task_id, CAST(x AS BIGINT), 'order' FROM (
        SELECT p.task_id, unnest(list_filter(list_transform(string_split(a.order_category_ids, ','),
                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: x <> '' AND regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS x
        FROM pairs p JOIN parsed_actions a ON a.session_id = p.session_id AND a.load_date BETWEEN p.start_date AND p.end_date
        WHERE a.user_id IS NOT NULL AND a.order_category_ids IS NOT NULL AND a.order_category_ids <> '')
    UNION ALL
    SELECT task_id, CAST(x AS BIGINT), 'pay' FROM (
        SELECT p.task_id, unnest(list_filter(list_transform(string_split(a.pay_category_ids, ','),
                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: x <> '' AND regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS x
        FROM pairs p JOIN parsed_actions a ON a.session_id = p.session_id AND a.load_date BETWEEN p.start_date AND p.end_date
        WHERE a.user_id IS NOT NULL AND a.pay_category_ids IS NOT NULL AND a.pay_category_ids <> '')
),
category_counts AS (
    SELECT task_id, category_id,
           count(*) FILTER (WHERE kind = 'click') AS click_count,
           count(*) FILTER (WHERE kind = 'order') AS order_count,
           count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM events GROUP BY task_id, category_id
),
ranked AS (
    SELECT task_id,
           CAST(row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
           category_id, click_count, order_count, pay_count
    FROM category_counts
)
SELECT * FROM ranked WHERE rank <= 10
