WITH RECURSIVE lengths AS (
    SELECT unnest([300, 3600, 21600, 86400]) AS ttl_seconds
), offered AS (
    SELECT transaction_id, epoch_us(received_at) AS micros, (customer_id, amount, currency, timestamp_ms) AS payload,
           row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, submission_id) AS place
    FROM {{valid_submissions}}
), accepted AS (
    SELECT unnest((SELECT list(ttl_seconds) FROM lengths)) AS ttl_seconds, transaction_id, micros, place
    FROM offered WHERE place = 1
    UNION ALL
    SELECT ttl_seconds, later.transaction_id, min(later.micros), min(later.place)
    FROM accepted JOIN offered AS later
      ON later.transaction_id = accepted.transaction_id AND later.micros >= accepted.micros + ttl_seconds * 1e6::BIGINT
    GROUP BY ttl_seconds, later.transaction_id
), judged AS (
    SELECT ttl_seconds, held.place, held.place = accepted.place AS is_accepted,
           held.payload IS DISTINCT FROM holder.payload AS differs
    FROM accepted
    JOIN offered AS holder USING (transaction_id, place)
    JOIN offered AS held ON held.transaction_id = accepted.transaction_id
                        AND held.micros - accepted.micros BETWEEN 0 AND ttl_seconds * 1e6::BIGINT - 1
)
SELECT ttl_seconds, count(*) FILTER (is_accepted) AS accepted_count, count(*) FILTER (NOT is_accepted) AS blocked_count,
       count(*) FILTER (is_accepted AND place > 1) AS passed_repeat_count,
       count(*) FILTER (differs) AS swallowed_change_count
FROM lengths LEFT JOIN judged USING (ttl_seconds) GROUP BY ALL
