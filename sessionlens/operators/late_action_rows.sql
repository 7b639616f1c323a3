WITH
-- include: _parsed_actions
SELECT load_date AS date, count(*) AS late_rows, CAST(max(date_diff('day', CAST(ts AS DATE), load_date)) AS INTEGER) AS max_delay_days
FROM parsed_actions
WHERE load_date IS NOT NULL AND ts IS NOT NULL AND CAST(ts AS DATE) < load_date
GROUP BY load_date
