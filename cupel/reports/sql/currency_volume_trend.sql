WITH days AS (
    SELECT currency, timezone('UTC', event_timestamp)::DATE AS event_date, sum(amount) AS day_volume
    FROM silver_history WHERE currency IS NOT NULL AND event_timestamp IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
)
SELECT *, sum(day_volume) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) / 7 AS week_average,
       sum(day_volume) OVER by_day AS running_volume,
       sum(day_volume) OVER (by_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
           AS prior_week_volume
FROM days
WINDOW by_day AS (PARTITION BY currency ORDER BY event_date)
