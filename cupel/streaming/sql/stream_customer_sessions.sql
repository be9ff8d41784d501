WITH pauses AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_order > 1800000000 AS after_pause
    FROM producer_inbox WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY received_at, submission_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY received_at) AS session_no
    FROM pauses
)
SELECT customer_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS submission_count, max(amount) FILTER (isfinite(amount)) AS max_amount
FROM numbered
GROUP BY customer_id, session_no
