SELECT currency, sum(amount) AS total_volume, count(transaction_id) AS total_count
FROM {{decoded_messages}}
GROUP BY currency
