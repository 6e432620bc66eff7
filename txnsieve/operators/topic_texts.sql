-- The messages of the three topics, with times in UTC and values as text. A value that is not UTF-8
-- is cut into the longest sequences that could begin a character, and each broken one becomes U+FFFD.
SELECT topic, kafka_partition, kafka_offset, kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, kafka_key,
       octet_length(kafka_value) AS value_bytes,
       coalesce(try(decode(kafka_value)), array_to_string([
           coalesce(try(decode(unhex(bytes))), chr(65533))
           FOR bytes IN regexp_extract_all(hex(kafka_value), concat_ws('|',
               '(C[2-9A-F]|D.)[89AB].',
               '(E0[AB].|E[1-9A-CEF][89AB].|ED[89].)([89AB].)?',
               '(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}',
               '..'))
       ], '')) AS raw_json
FROM (
    SELECT 'transactions' AS topic, * FROM txn_messages
    UNION ALL SELECT 'transactions_valid', * FROM valid_messages
    UNION ALL SELECT 'transactions_dlq', * FROM dlq_messages
)
