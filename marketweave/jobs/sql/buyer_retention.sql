WITH dated AS (
    SELECT user_id, action_type, event_time::DATE AS day,
        min(event_time::DATE) OVER (PARTITION BY user_id) AS cohort_date
    FROM history WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
cohorts AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL)
SELECT cohort_date, (day - cohort_date)::INTEGER AS day_no, cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (action_type = 'ACHAT') AS buying_users,
    count(DISTINCT user_id) / cohort_users AS retention
FROM dated JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day, cohort_users
