WITH weeks AS (
    SELECT customer_id, date_trunc('week', timezone('UTC', event_timestamp))::DATE AS monday,
           min(monday) OVER (PARTITION BY customer_id) AS cohort_week
    FROM silver_history WHERE customer_id IS NOT NULL AND event_timestamp >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT customer_id) AS active_count, active_count / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
