SELECT submission_id, submission.transaction_id,
       CASE WHEN reported_at IS NULL THEN 'unreported' WHEN error_text IS NULL THEN 'delivered' ELSE 'failed' END
           AS outcome,
       (epoch_us(reported_at) - epoch_us(received_at)) // 1000 AS latency_ms
FROM producer_inbox AS submission
LEFT JOIN delivery_reports AS report
  ON report.transaction_id = submission.transaction_id
 AND epoch_us(reported_at) BETWEEN epoch_us(received_at) AND epoch_us(received_at) + 300000000
WHERE submission.transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY reported_at, error_text IS NOT NULL) = 1
