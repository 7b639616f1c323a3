WITH analysis_tasks AS (SELECT * FROM main.analysis_tasks UNION ALL SELECT * FROM page_flow_tasks),
-- include: _parsed_actions
,
-- include: _decoded_tasks
, flow_src AS (
    SELECT task_id,
           CASE WHEN strpos(task_param, '"') = 0 THEN replace(task_param, '''', '"') ELSE task_param END AS j
    FROM analysis_tasks
),
flows AS (
    SELECT f.task_id, d.start_date, d.end_date,
           list_filter(string_split(nullif(CASE WHEN json_valid(f.j) AND json_type(f.j, '$.targetPageFlow') = 'ARRAY' THEN json_extract_string(f.j, '$.targetPageFlow[0]') END, ''), ','),
                       lambda x: trim(x) <> '') AS items
    FROM flow_src f JOIN decoded_tasks d ON d.task_id = f.task_id AND d.valid
),
good_flows AS (
    SELECT task_id, start_date, end_date, list_transform(items, lambda x: CAST(trim(x) AS BIGINT)) AS flow
    FROM flows
    WHERE items IS NOT NULL AND len(items) >= 2
      AND len(list_filter(items, lambda x: NOT coalesce(regexp_full_match(trim(x), '[+-]?[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL, false))) = 0
),
steps AS (
    SELECT task_id, i AS step, flow[i] AS from_page, flow[i + 1] AS to_page
    FROM good_flows, range(1, 1000) r(i)
    WHERE i <= len(flow) - 1
),
task_actions AS (
    SELECT g.task_id, a.session_id, a.page_id, a.ts
    FROM good_flows g JOIN parsed_actions a ON a.load_date BETWEEN g.start_date AND g.end_date
    WHERE a.session_id IS NOT NULL AND a.user_id IS NOT NULL AND a.page_id IS NOT NULL
),
jumps AS (
    SELECT task_id, page_id AS from_page,
           lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY ts, page_id) AS to_page
    FROM task_actions WHERE ts IS NOT NULL
),
jump_counts AS (
    SELECT s.task_id, s.step, count(j.task_id) AS jump_count
    FROM steps s LEFT JOIN jumps j ON j.task_id = s.task_id AND j.from_page = s.from_page AND j.to_page = s.to_page
    GROUP BY s.task_id, s.step
),
visits AS (
    SELECT s.task_id, count(a.task_id) AS visits
    FROM steps s LEFT JOIN task_actions a ON a.task_id = s.task_id AND a.page_id = s.from_page
    WHERE s.step = 1
    GROUP BY s.task_id
),
counted AS (
    SELECT s.task_id, s.step, s.from_page, s.to_page, c.jump_count, v.visits,
           CASE WHEN s.step = 1 THEN v.visits ELSE lag(c.jump_count) OVER (PARTITION BY s.task_id ORDER BY s.step) END AS base_count
    FROM steps s JOIN jump_counts c ON c.task_id = s.task_id AND c.step = s.step JOIN visits v ON v.task_id = s.task_id
)
SELECT task_id, step, from_page, to_page, base_count, jump_count,
       CAST((200 * jump_count + base_count) // (2 * nullif(base_count, 0)) AS DOUBLE) / 100 AS conversion_rate
FROM counted
