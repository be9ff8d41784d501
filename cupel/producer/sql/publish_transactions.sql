WITH records AS {{sent_submissions}}
SELECT submission_id, 'transactions' AS topic, value_hex FROM {{framed_records}}
