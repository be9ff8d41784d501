SELECT (reported_at AT TIME ZONE 'UTC')::DATE AS report_date, topic,
       regexp_replace(regexp_replace(error_text, '(?s):.*', ''), '[0-9]+', '#', 'g') AS error_kind,
       count(*) AS report_count, count(DISTINCT msg_partition) AS partition_count,
       min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM delivery_reports GROUP BY ALL
