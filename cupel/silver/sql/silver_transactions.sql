SELECT transaction_id, customer_id, amount, currency, "timestamp",
       CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz("timestamp" * 1000) END AS event_timestamp
FROM {{decoded_messages}}
