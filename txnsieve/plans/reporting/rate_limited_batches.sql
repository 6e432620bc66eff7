-- uses: screened_events
-- A message is taken once it is available, and at least one trigger after the message 200 places ahead of it.
WITH queued AS (
    SELECT *, row_number() OVER (ORDER BY kafka_timestamp, kafka_partition, kafka_offset) - 1 AS place,
           to_seconds(place // 200 * 10) AS wait
    FROM screened_events
), taken AS (
    SELECT *, max(batch_time - wait) OVER (PARTITION BY place % 200 ORDER BY place) + wait AS trigger_time,
           field_error IS NULL AND event_time < trigger_time - INTERVAL 3 MINUTE AS taken_late
    FROM queued
), arrived AS (SELECT batch_time, max(place) AS last_arrived FROM queued GROUP BY batch_time)
SELECT row_number() OVER (ORDER BY trigger_time) - 1 AS batch_id, trigger_time, count(*) AS message_count,
       max(last_arrived) - max(place) AS backlog, count(*) FILTER (taken_late) AS late_count,
       count(*) FILTER (taken_late AND NOT is_late) AS late_by_limit_count
FROM taken ASOF JOIN arrived ON taken.trigger_time >= arrived.batch_time
GROUP BY trigger_time
