WITH
-- include: _parsed_actions
, active AS (SELECT DISTINCT user_id, load_date FROM parsed_actions WHERE user_id IS NOT NULL AND load_date IS NOT NULL),
cohorts AS (SELECT user_id, min(load_date) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(load_date - cohort_date AS INTEGER) AS days_later, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY 1, 2, 3
