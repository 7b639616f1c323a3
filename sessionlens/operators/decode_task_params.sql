WITH
-- include: _decoded_tasks
SELECT task_id, valid, start_date, end_date, start_age, end_age, professionals, cities, sexes, keywords, category_ids
FROM decoded_tasks
