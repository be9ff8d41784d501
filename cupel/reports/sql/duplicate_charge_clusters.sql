WITH RECURSIVE links AS (
    SELECT DISTINCT one.transaction_id AS source, other.transaction_id AS target
    FROM silver_history AS one JOIN silver_history AS other USING (customer_id, currency, amount)
    WHERE isfinite(one.amount) AND one.transaction_id <> other.transaction_id
      AND abs(epoch_us(one.event_timestamp) - epoch_us(other.event_timestamp)) <= 60000000
), reachable AS (
    SELECT source, source AS target FROM links
    UNION
    SELECT reachable.source, links.target FROM reachable JOIN links ON links.source = reachable.target
)
SELECT source AS transaction_id, min(target) AS cluster_id, count(DISTINCT target) AS cluster_size
FROM reachable
GROUP BY source
