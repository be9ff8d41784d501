WITH expected AS (
    SELECT transaction_id, count(*) AS sends FROM {{sent_submissions}} GROUP BY transaction_id
), found AS (
    SELECT transaction_id, count(DISTINCT (topic, msg_partition, msg_offset)) AS messages
    FROM {{decoded_messages}} GROUP BY transaction_id
)
SELECT transaction_id, coalesce(sends, 0) AS expected_count, coalesce(messages, 0) AS found_count,
       CASE WHEN found_count < expected_count THEN 'missing' ELSE 'surplus' END AS finding
FROM (SELECT DISTINCT transaction_id FROM producer_inbox WHERE transaction_id IS NOT NULL)
LEFT JOIN expected USING (transaction_id)
LEFT JOIN found USING (transaction_id)
WHERE expected_count <> found_count
