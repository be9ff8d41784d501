SELECT message.topic, message.msg_partition, msg_offset,
       CASE WHEN count(range_id) = 0 THEN 'skipped' ELSE 'reread' END AS finding,
       count(range_id) AS range_count, min(range_id) AS first_range_id
FROM {{messages_with_resume_points}} AS message
LEFT JOIN (SELECT * FROM checkpoint_ranges WHERE committed_at IS NOT NULL) AS covering
  ON covering.topic = message.topic AND covering.msg_partition = message.msg_partition
 AND msg_offset >= from_offset AND msg_offset < until_offset
WHERE NOT is_pending
GROUP BY message.topic, message.msg_partition, msg_offset
HAVING range_count <> 1
