WITH
-- include: _enriched
,
-- include: _decoded_tasks
, t AS (SELECT * FROM decoded_tasks WHERE task_id = (SELECT min(task_id) FROM decoded_tasks WHERE valid))
SELECT e.* FROM enriched e, t
WHERE (t.start_age IS NULL OR t.end_age IS NULL OR coalesce(e.age BETWEEN t.start_age AND t.end_age, false))
  AND (t.professionals IS NULL OR coalesce(list_contains(t.professionals, e.professional), false))
  AND (t.cities IS NULL OR coalesce(list_contains(t.cities, e.city), false))
  AND (t.sexes IS NULL OR coalesce(list_contains(t.sexes, e.sex), false))
  AND (t.keywords IS NULL OR coalesce(list_has_any(e.search_keywords, t.keywords), false))
  AND (t.category_ids IS NULL OR coalesce(list_has_any(e.click_category_ids, t.category_ids), false))
