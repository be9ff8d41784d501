WITH totals AS (
    SELECT customer_id, round(sum(amount), 2) AS total_spent
    FROM silver_history WHERE customer_id IS NOT NULL AND isfinite(amount)
    GROUP BY customer_id
    HAVING total_spent > 0
)
SELECT customer_id, total_spent, row_number() OVER by_spending AS spend_rank,
       (1 + 10 * (spend_rank - 1) // count(*) OVER ())::INT AS decile,
       sum(total_spent) OVER by_spending / sum(total_spent) OVER () AS cumulative_share
FROM totals
WINDOW by_spending AS (ORDER BY total_spent DESC, customer_id)
