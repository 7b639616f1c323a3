WITH winners AS (
    SELECT record_id, field, arg_max(value, {'t': patched_at, 'p': patch_id}) AS value
    FROM record_patches
    WHERE value IS NOT NULL
    GROUP BY record_id, field
),
items AS (
    SELECT p.record_id, p.packed, u.pos, u.item, split_part(u.item, '=', 1) AS k
    FROM packed_sessions p,
         LATERAL (SELECT unnest(string_split(p.packed, '|')) AS item, generate_subscripts(string_split(p.packed, '|'), 1) AS pos) u
    WHERE p.packed IS NOT NULL
),
firsts AS (
    SELECT record_id, pos, item, k, pos = min(pos) OVER (PARTITION BY record_id, k) AS is_first FROM items
),
patched AS (
    SELECT f.record_id,
           string_agg(CASE WHEN f.is_first AND w.value IS NOT NULL THEN f.k || '=' || w.value ELSE f.item END, '|' ORDER BY f.pos) AS packed
    FROM firsts f LEFT JOIN winners w ON w.record_id = f.record_id AND w.field = f.k
    GROUP BY f.record_id
)
SELECT p.record_id, CASE WHEN p.packed IS NULL THEN NULL ELSE x.packed END AS packed
FROM packed_sessions p LEFT JOIN patched x ON x.record_id = p.record_id
