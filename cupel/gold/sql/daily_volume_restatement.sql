WITH records AS (
    SELECT transaction_id, amount, currency, timestamp_ms, false AS is_message FROM silver_history
    UNION ALL
    SELECT transaction_id, amount, currency, "timestamp", true FROM {{decoded_messages}}
), dated AS (
    SELECT *, make_timestamp(timestamp_ms * 1000)::DATE AS event_date
    FROM records WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999
)
SELECT event_date, currency, sum(amount) AS total_volume, count(transaction_id) AS total_count,
       count(*) FILTER (is_message) AS added_count,
       bool_or(bool_or(is_message)) OVER whole_day AND bool_or(bool_or(NOT is_message)) OVER whole_day AS restated
FROM dated
GROUP BY event_date, currency
WINDOW whole_day AS (PARTITION BY event_date)
