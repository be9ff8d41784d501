-- The rows of a table `records` with `value_hex`: byte 0, schema id 1 and the Avro transaction record.
WITH numbers AS (
    SELECT *, [CASE WHEN n < 0 THEN -2 * n::HUGEINT - 1 ELSE 2 * n::HUGEINT END
               FOR n IN [strlen(transaction_id), customer_id, strlen(currency), timestamp_ms]] AS zigzags,
           CASE WHEN isnan(amount) THEN '7FF8000000000000' ELSE hex(amount::BIT::BLOB) END AS amount_hex
    FROM records
), parts AS (
    SELECT *, [array_to_string([printf('%02X', (((z >> (7 * i)) & 127) + 128 * (z >> (7 * i) > 127)::INT)::INT)
                                FOR i IN range(10) IF i = 0 OR z >> (7 * i) > 0], '')
               FOR z IN zigzags] AS varints
    FROM numbers
)
SELECT *, '0000000001' || varints[1] || hex(transaction_id) || varints[2]
          || array_to_string([substr(amount_hex, 15 - 2 * i, 2) FOR i IN range(8)], '')
          || varints[3] || hex(currency) || varints[4] AS value_hex
FROM parts
