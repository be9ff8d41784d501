-- Every message row with `decoded` and the transaction record's fields, read from the value's hex digits.
WITH id_length AS (
    SELECT *, substr(hex(msg_value), 11) AS body,
           regexp_extract(body, '^([89A-F].){0,9}[0-7].') AS id_varint
    FROM topic_messages
), id_field AS (
    SELECT *, list_sum([(('0x' || substr(id_varint, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)
                        FOR i IN range(length(id_varint) // 2)]) AS id_digits,
           substr(body, length(id_varint) + least(id_digits, length(body))::BIGINT + 1) AS after_id
    FROM id_length
), middle AS (
    SELECT *, regexp_extract(after_id, '^((?:[89A-F].){0,4}[0-7].)(.{16})((?:[89A-F].){0,9}[0-7].)(.*)',
                             ['customer', 'amount', 'currency_varint', 'rest']) AS part
    FROM id_field
), currency_field AS (
    SELECT *, list_sum([(('0x' || substr(part.currency_varint, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)
                        FOR i IN range(length(part.currency_varint) // 2)]) AS currency_digits,
           regexp_extract(substr(part.rest, least(currency_digits, length(body))::BIGINT + 1),
                          '^([89A-F].){0,9}[0-7].') AS time_varint
    FROM middle
), fields AS (
    SELECT *,
           try(decode(unhex(substr(body, length(id_varint) + 1, id_digits::BIGINT)))) AS id_text,
           try(decode(unhex(substr(part.rest, 1, currency_digits::BIGINT)))) AS currency_text,
           list_sum([(('0x' || substr(part.customer, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)
                     FOR i IN range(length(part.customer) // 2)]) AS customer_zigzag,
           list_sum([(('0x' || substr(time_varint, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)
                     FOR i IN range(length(time_varint) // 2)]) AS time_zigzag,
           coalesce(id_digits % 2 = 0 AND currency_digits % 2 = 0 AND id_text IS NOT NULL
                    AND currency_text IS NOT NULL AND customer_zigzag >> 32 = 0 AND time_zigzag >> 64 = 0,
                    false) AS decoded
    FROM currency_field
)
SELECT topic, msg_partition, msg_offset, msg_timestamp, msg_value, decoded,
       CASE WHEN decoded THEN id_text END AS transaction_id,
       CASE WHEN decoded THEN xor(customer_zigzag >> 1, -(customer_zigzag & 1))::INT END AS customer_id,
       CASE WHEN decoded THEN
           unhex(array_to_string([substr(part.amount, 15 - 2 * i, 2) FOR i IN range(8)], ''))::BIT::DOUBLE
       END AS amount,
       CASE WHEN decoded THEN currency_text END AS currency,
       CASE WHEN decoded THEN xor(time_zigzag >> 1, -(time_zigzag & 1))::BIGINT END AS "timestamp"
FROM fields
