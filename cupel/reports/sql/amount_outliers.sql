WITH finite AS (
    SELECT transaction_id, customer_id, currency, amount FROM silver_history WHERE isfinite(amount)
), quartiles AS (
    SELECT customer_id, currency,
           list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM finite GROUP BY customer_id, currency
    HAVING count(*) >= 8
)
SELECT *, CASE WHEN amount > upper_quartile + 3 * (upper_quartile - lower_quartile) THEN 'high'
               WHEN amount < lower_quartile - 3 * (upper_quartile - lower_quartile) THEN 'low' END AS direction
FROM finite JOIN quartiles USING (customer_id, currency)
WHERE direction IS NOT NULL
