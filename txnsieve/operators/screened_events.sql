-- uses: topic_members
-- The input messages, decoded and judged by everything that needs only the message itself.
WITH decoded AS (
    SELECT * EXCLUDE (topic, members), members['user_id'].text AS user_id, members['amount'].number AS amount,
           members['timestamp'].text AS timestamp, members['source'].text AS source
    FROM topic_members WHERE topic = 'transactions'
), timed AS (
    SELECT *, {{event_time}} AS event_time, {{batch_time}} AS batch_time FROM decoded
)
SELECT *, {{field_error}} AS field_error,
       date_diff('second', event_time, batch_time) AS delay_seconds,
       coalesce(delay_seconds > 180, false) AS is_late,
       coalesce(field_error, CASE WHEN is_late THEN 'LATE_EVENT' END) AS own_error
FROM timed
