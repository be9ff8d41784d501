SELECT time_bucket(INTERVAL 5 MINUTE, inbox.received_at, 'UTC') AS run_start,
       count(*) AS offered_count,
       count(*) - count(valid.submission_id) AS invalid_count,
       count(sent.submission_id) AS sent_count,
       count(valid.submission_id) - count(sent.submission_id) AS blocked_count
FROM producer_inbox AS inbox
LEFT JOIN {{valid_submissions}} AS valid ON valid.submission_id = inbox.submission_id
LEFT JOIN {{sent_submissions}} AS sent ON sent.submission_id = inbox.submission_id
GROUP BY run_start
