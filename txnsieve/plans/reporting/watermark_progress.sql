-- uses: batch_watermarks
WITH setters AS (
    SELECT DISTINCT ON (event_time) event_time AS newest, kafka_partition AS setter_partition,
           kafka_offset AS setter_offset
    FROM screened_events ORDER BY event_time, batch_time, kafka_partition, kafka_offset
)
SELECT batch_time, max_event_time, watermark, setter_partition, setter_offset,
       coalesce(watermark > batch_time, false) AS is_ahead,
       count(*) FILTER (field_error IS NULL AND is_late) AS late_by_clock,
       count(*) FILTER (field_error IS NULL AND event_time < watermark) AS late_by_watermark,
       count(*) FILTER (own_error IS NULL AND event_time < watermark) AS late_by_watermark_only
FROM screened_events JOIN batch_watermarks USING (batch_time) LEFT JOIN setters USING (newest)
GROUP BY ALL
