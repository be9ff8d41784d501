WITH timely AS (
    SELECT currency, amount, "timestamp" // 900000 - unnest([0, 1, 2, 3]) AS quarter_hour
    FROM {{decoded_messages}}
    WHERE "timestamp"::HUGEINT * 1000 - epoch_us(msg_timestamp) BETWEEN -3600000000 AND 300000000
)
SELECT make_timestamptz(quarter_hour * 900000000) AS window_start, currency,
       sum(amount) AS total_volume, count(*) AS total_count
FROM timely
GROUP BY quarter_hour, currency
