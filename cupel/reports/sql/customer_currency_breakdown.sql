WITH spending AS (
    SELECT customer_id, amount,
           translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM silver_history WHERE customer_id IS NOT NULL AND isfinite(amount)
), by_code AS (
    SELECT customer_id, CASE WHEN code IN ('USD', 'EUR', 'TRY') THEN code END AS main, sum(amount) AS spent,
           count(*) AS uses
    FROM spending GROUP BY ALL
)
SELECT customer_id,
       coalesce(sum(spent) FILTER (main = 'USD'), 0) AS usd_spent,
       coalesce(sum(spent) FILTER (main = 'EUR'), 0) AS eur_spent,
       coalesce(sum(spent) FILTER (main = 'TRY'), 0) AS try_spent,
       coalesce(sum(uses) FILTER (main IS NULL), 0)::BIGINT AS other_count,
       first(main ORDER BY uses DESC, main) FILTER (main IS NOT NULL) AS main_currency
FROM by_code
GROUP BY customer_id
