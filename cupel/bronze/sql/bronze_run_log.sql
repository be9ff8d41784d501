SELECT run_at,
       CASE count(committed_at) WHEN count(*) THEN 'complete' WHEN 0 THEN 'failed' ELSE 'partial' END AS status,
       count(*) AS range_count, count(committed_at) AS committed_range_count,
       sum(greatest(until_offset - from_offset, 0))::BIGINT AS planned_offsets,
       coalesce(sum(greatest(until_offset - from_offset, 0)) FILTER (committed_at IS NOT NULL), 0)::BIGINT
           AS committed_offsets,
       floor((epoch_us(max(committed_at)) - epoch_us(run_at)) / 1000)::BIGINT AS duration_ms
FROM checkpoint_ranges GROUP BY run_at
