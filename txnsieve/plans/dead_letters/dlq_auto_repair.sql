-- uses: dead_letters
WITH members AS (
    SELECT kafka_partition, kafka_offset, member.key AS name, last(member.value ->> '$' ORDER BY member.id) AS text,
           last(member.type ORDER BY member.id) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AS is_number
    FROM dead_letters, json_each(CASE WHEN try(json_type(raw_json)) = 'OBJECT' THEN raw_json END) AS member
    GROUP BY ALL
), sent AS (
    SELECT kafka_partition, kafka_offset, reason, max(text) FILTER (name = 'user_id') AS user_id,
           max(text) FILTER (
               name = 'amount' AND (is_number OR text SIMILAR TO 'NaN|-?Infinity|\d+(\.\d+)?')
           )::DOUBLE AS amount,
           max(text) FILTER (name = 'timestamp') AS sent_time, max(text) FILTER (name = 'source') AS sent_source
    FROM dead_letters LEFT JOIN members USING (kafka_partition, kafka_offset) GROUP BY ALL
), parsed AS (
    SELECT *, trim(sent_time, ' ') AS t, CASE
        WHEN t SIMILAR TO '\d{10}' THEN make_timestamp(t::BIGINT * 1000000)
        WHEN t NOT SIMILAR TO '.{11}([01]\d|2[0-3]):[0-5]\d:[0-5]\d.*' THEN NULL
        WHEN t SIMILAR TO '\d\d-\d\d-\d{4} .{8}' THEN try_strptime(t, '%d-%m-%Y %H:%M:%S')
        WHEN t SIMILAR TO '\d{4}/\d\d/\d\d .{8}' THEN try_strptime(t, '%Y/%m/%d %H:%M:%S')
        WHEN t SIMILAR TO '\d{4}-\d\d-\d\dT.{8}(\.\d+)?Z' THEN try_strptime(t[:19], '%Y-%m-%dT%H:%M:%S')
        WHEN t SIMILAR TO '\d{4}-\d\d-\d\dT.{8}(\.\d+)?[+-]([01]\d|2[0-3]):[0-5]\d'
            THEN try_strptime(t[:19] || t[-6:], '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC'
        END AS instant
    FROM sent
), repaired AS (
    SELECT *, coalesce(strftime(instant, '%Y-%m-%dT%H:%M:%SZ'), sent_time) AS timestamp, {{event_time}} AS event_time,
           CASE WHEN sent_source SIMILAR TO ' *[A-Za-z]+ *' AND lower(trim(sent_source)) IN ('mobile', 'web', 'pos')
                THEN lower(trim(sent_source)) ELSE sent_source END AS source
    FROM parsed
)
SELECT kafka_partition, kafka_offset, user_id, amount, timestamp, source, reason AS old_reason,
       {{field_error}} AS new_reason
FROM repaired
