WITH lost AS (
    SELECT transaction_id, max(reported_at) AS last_failed_at
    FROM delivery_reports ANTI JOIN {{decoded_messages}} USING (transaction_id)
    GROUP BY transaction_id
    HAVING count(error_text) = count(*)
), records AS (
    SELECT * FROM {{valid_submissions}} JOIN lost USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, submission_id DESC) = 1
)
SELECT transaction_id, submission_id, last_failed_at, value_hex FROM {{framed_records}}
