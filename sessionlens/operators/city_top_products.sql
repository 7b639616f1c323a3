WITH typed AS (
-- include: clean_actions
),
bought AS (
    SELECT DISTINCT user_id, unnest(pay_product_ids) AS product_id FROM typed
),
cities AS (
    SELECT DISTINCT user_id, nullif(trim(regexp_replace(nfc_normalize(lower(city)), '\s+', ' ', 'g')), '') AS city
    FROM user_profiles
),
buyers AS (
    SELECT city, user_id, product_id FROM bought JOIN cities USING (user_id) WHERE city IS NOT NULL
),
totals AS (
    SELECT city, count(DISTINCT user_id) AS total FROM buyers GROUP BY city
),
ranked AS (
    SELECT city, product_id, count(*) AS buyer_count,
           CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank
    FROM buyers GROUP BY city, product_id
)
SELECT city, rank, product_id, buyer_count, buyer_count / total AS reach
FROM ranked JOIN totals USING (city) WHERE rank <= 10
