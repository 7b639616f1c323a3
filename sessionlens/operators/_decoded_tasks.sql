task_src AS (
    SELECT task_id, task_param AS p,
           CASE WHEN strpos(task_param, '"') = 0 THEN replace(task_param, '''', '"') ELSE task_param END AS j
    FROM analysis_tasks
),
task_obj AS (
    SELECT task_id, CASE WHEN json_valid(j) THEN j END AS j,
           coalesce(p IS NOT NULL AND trim(p) LIKE '{%}'
                    AND CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END, false) AS is_object
    FROM task_src
),
task_raw AS (
    SELECT task_id, is_object,
        list_value(json_type(j, '$.startDate'), json_type(j, '$.endDate'), json_type(j, '$.startAge'),
                   json_type(j, '$.endAge'), json_type(j, '$.professionals'), json_type(j, '$.cities'),
                   json_type(j, '$.sex'), json_type(j, '$.keywords'), json_type(j, '$.categoryIds')) AS types,
        nullif(json_extract_string(j, '$.startDate[0]'), '') AS v_start_date,
        nullif(json_extract_string(j, '$.endDate[0]'), '') AS v_end_date,
        nullif(json_extract_string(j, '$.startAge[0]'), '') AS v_start_age,
        nullif(json_extract_string(j, '$.endAge[0]'), '') AS v_end_age,
        nullif(json_extract_string(j, '$.professionals[0]'), '') AS v_professionals,
        nullif(json_extract_string(j, '$.cities[0]'), '') AS v_cities,
        nullif(json_extract_string(j, '$.sex[0]'), '') AS v_sex,
        nullif(json_extract_string(j, '$.keywords[0]'), '') AS v_keywords,
        nullif(json_extract_string(j, '$.categoryIds[0]'), '') AS v_category_ids
    FROM task_obj
    WHERE is_object
    UNION ALL
    SELECT task_id, is_object, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM task_obj
    WHERE NOT is_object
),
task_checked AS (
    SELECT *,
        CASE WHEN v_category_ids IS NULL THEN NULL
             ELSE list_filter(string_split(v_category_ids, ','), lambda x: x <> '') END AS category_items,
        coalesce(regexp_full_match(v_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(v_start_date, '%Y-%m-%d') IS NOT NULL, false)
        AND coalesce(regexp_full_match(v_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(v_end_date, '%Y-%m-%d') IS NOT NULL, false) AS dates_ok
    FROM task_raw
),
decoded_tasks AS (
    SELECT task_id, reason, reason IS NULL AS valid,
        CASE WHEN reason IS NULL THEN CAST(try_strptime(v_start_date, '%Y-%m-%d') AS DATE) END AS start_date,
        CASE WHEN reason IS NULL THEN CAST(try_strptime(v_end_date, '%Y-%m-%d') AS DATE) END AS end_date,
        CASE WHEN reason IS NULL THEN TRY_CAST(v_start_age AS INTEGER) END AS start_age,
        CASE WHEN reason IS NULL THEN TRY_CAST(v_end_age AS INTEGER) END AS end_age,
        CASE WHEN reason IS NULL AND v_professionals IS NOT NULL THEN list_filter(string_split(v_professionals, ','), lambda x: x <> '') END AS professionals,
        CASE WHEN reason IS NULL AND v_cities IS NOT NULL THEN list_filter(string_split(v_cities, ','), lambda x: x <> '') END AS cities,
        CASE WHEN reason IS NULL AND v_sex IS NOT NULL THEN list_filter(string_split(v_sex, ','), lambda x: x <> '') END AS sexes,
        CASE WHEN reason IS NULL AND v_keywords IS NOT NULL THEN list_filter(string_split(v_keywords, ','), lambda x: x <> '') END AS keywords,
        CASE WHEN reason IS NULL THEN list_transform(category_items, lambda x: CAST(x AS BIGINT)) END AS category_ids
    FROM (
        SELECT *,
            CASE WHEN NOT is_object THEN 'malformed_json'
                 WHEN len(list_filter(types, lambda t: t IS NOT NULL AND t NOT IN ('ARRAY', 'NULL'))) > 0 THEN 'not_array'
                 WHEN v_start_date IS NULL OR v_end_date IS NULL THEN 'missing_date'
                 WHEN NOT dates_ok THEN 'bad_date'
                 WHEN (v_start_age IS NOT NULL AND NOT coalesce(regexp_full_match(v_start_age, '[+-]?[0-9]+') AND TRY_CAST(v_start_age AS INTEGER) IS NOT NULL, false))
                   OR (v_end_age IS NOT NULL AND NOT coalesce(regexp_full_match(v_end_age, '[+-]?[0-9]+') AND TRY_CAST(v_end_age AS INTEGER) IS NOT NULL, false)) THEN 'bad_age'
                 WHEN len(list_filter(coalesce(category_items, []), lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) > 0 THEN 'bad_category'
            END AS reason
        FROM task_checked
    ) r
)
