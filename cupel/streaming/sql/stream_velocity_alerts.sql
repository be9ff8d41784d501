-- A range frame also holds the later rows of the same instant, which are subtracted again.
SELECT submission_id, customer_id, received_at,
       count(*) OVER recent + 1 - row_number() OVER same_instant AS recent_count,
       min(received_at) OVER recent AS since_at
FROM producer_inbox
WHERE customer_id IS NOT NULL
WINDOW recent AS (PARTITION BY customer_id ORDER BY epoch_us(received_at) RANGE 299999999 PRECEDING),
       same_instant AS (PARTITION BY customer_id, received_at ORDER BY submission_id DESC)
QUALIFY recent_count >= 5
