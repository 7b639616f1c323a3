WITH typed AS (
-- include: clean_actions
),
baskets AS (
    SELECT DISTINCT session_id, unnest(pay_product_ids) AS product_id
    FROM typed WHERE session_id IS NOT NULL AND user_id IS NOT NULL
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS basket_count
    FROM baskets a JOIN baskets b ON a.session_id = b.session_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, other_product_id) AS INTEGER) AS rank
    FROM pairs
)
SELECT product_id, rank, other_product_id, basket_count,
       basket_count / (SELECT count(*) FROM baskets b WHERE b.product_id = ranked.product_id) AS confidence
FROM ranked WHERE rank <= 10
