WITH members AS (
    SELECT line_id, line_text, object,
           CASE WHEN json_type(object, '$.transaction_id') = 'VARCHAR' THEN object ->> '$.transaction_id' END
               AS transaction_id,
           CASE WHEN regexp_full_match(object ->> '$.user_id', 'user-[0-9]+')
                THEN TRY_CAST(substr(object ->> '$.user_id', 6) AS INT) END AS customer_id,
           CASE WHEN json_type(object, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (object ->> '$.amount')::DOUBLE END AS amount,
           CASE WHEN json_type(object, '$.currency') = 'VARCHAR' THEN object ->> '$.currency' END AS currency,
           CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (object ->> '$.timestamp')::DOUBLE END AS seconds,
           CASE WHEN seconds = floor(seconds) AND seconds BETWEEN 0 AND 99999999999
                THEN seconds::BIGINT * 1000 END AS "timestamp",
           CASE WHEN json_type(object, '$.source_system') = 'VARCHAR' THEN object ->> '$.source_system' END
               AS source_system,
           CASE WHEN json_type(object, '$.status') = 'VARCHAR' THEN object ->> '$.status' END AS status
    FROM {{source_objects}}
)
SELECT *, CASE WHEN regexp_full_match(coalesce(line_text, ''), '[ \t\r\n]*') THEN 'blank'
               WHEN object IS NULL THEN 'malformed'
               WHEN transaction_id IS NULL THEN 'transaction_id'
               WHEN customer_id IS NULL THEN 'user_id'
               WHEN amount IS NULL THEN 'amount'
               WHEN currency IS NULL THEN 'currency'
               WHEN "timestamp" IS NULL THEN 'timestamp' END AS reason
FROM members
