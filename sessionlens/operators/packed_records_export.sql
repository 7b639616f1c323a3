WITH
-- include: _enriched
SELECT session_id,
       'sessionid=' || coalesce(session_id, '')
       || '|searchKeywords=' || coalesce(array_to_string(search_keywords, ','), '')
       || '|clickCategoryIds=' || coalesce(array_to_string(click_category_ids, ','), '')
       || '|visitLength=' || coalesce(CAST(visit_length AS VARCHAR), '')
       || '|stepLength=' || coalesce(CAST(step_length AS VARCHAR), '')
       || '|age=' || coalesce(CAST(age AS VARCHAR), '')
       || '|professional=' || coalesce(professional, '')
       || '|city=' || coalesce(city, '')
       || '|sex=' || coalesce(sex, '') AS packed
FROM enriched
