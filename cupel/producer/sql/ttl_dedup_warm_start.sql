WITH cached AS (
    SELECT submission_id, transaction_id, 'blocked_by_cache' AS outcome, expires_at AS blocked_until
    FROM producer_inbox JOIN cached_ids USING (transaction_id)
    WHERE expires_at > received_at
), offered AS (
    SELECT submission_id, transaction_id AS chain, epoch_us(received_at) AS micros,
           row_number() OVER (ORDER BY received_at, submission_id) AS place
    FROM producer_inbox ANTI JOIN cached USING (submission_id)
    WHERE transaction_id IS NOT NULL
)
SELECT * FROM cached
UNION ALL
SELECT offered.submission_id, offered.chain,
       CASE WHEN offered.place = holder.place THEN 'accepted' ELSE 'blocked_in_run' END,
       make_timestamptz(holder.micros + 3600000000)
FROM offered
JOIN {{hourly_chain}} AS holder
  ON holder.chain = offered.chain AND offered.micros - holder.micros BETWEEN 0 AND 3599999999
