WITH submissions AS (
    SELECT timezone('UTC', received_at)::DATE AS received_date, source_system,
           submission_id NOT IN (SELECT submission_id FROM {{valid_submissions}}) AS is_invalid,
           transaction_id IS NOT NULL
               AND row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, submission_id) > 1 AS is_repeat,
           CASE WHEN timestamp_ms >= 0 THEN floor(epoch_us(received_at) * 0.001)::BIGINT - timestamp_ms END AS lag
    FROM producer_inbox
)
SELECT received_date, source_system, count(*) AS offered_count,
       count(*) FILTER (is_invalid) AS invalid_count, count(*) FILTER (is_repeat) AS repeat_count,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_ms,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_ms
FROM submissions
GROUP BY received_date, source_system
