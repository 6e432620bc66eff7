-- uses: stream_cross_batch_dedup
WITH routed AS (
    SELECT batch_time, event_time, route
    FROM screened_events JOIN stream_cross_batch_dedup USING (kafka_partition, kafka_offset)
), batches AS (
    SELECT batch_time, count(*) AS input_rows, count(*) FILTER (route = 'valid') AS added_rows
    FROM routed GROUP BY batch_time
), held AS (
    SELECT *, (SELECT count(*) FROM routed
               WHERE route = 'valid' AND routed.batch_time <= batches.batch_time
                 AND event_time >= batches.batch_time - INTERVAL 170 SECOND) AS state_rows
    FROM batches
)
SELECT batch_time, input_rows, (sum(input_rows) OVER () - sum(input_rows) OVER in_order)::BIGINT AS backlog, added_rows,
       lag(state_rows, 1, 0) OVER in_order + added_rows - state_rows AS forgotten_rows, state_rows
FROM held
WINDOW in_order AS (ORDER BY batch_time)
