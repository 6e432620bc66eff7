-- uses: classified_events, batch_watermarks
SELECT kafka_partition, kafka_offset, watermark, reason AS error_reason, if(reason IS NULL, 'valid', 'dlq') AS route
FROM (
    SELECT *, coalesce(field_error, CASE WHEN event_time < watermark THEN 'LATE_EVENT'
                                         WHEN copy_number > 1 THEN 'DUPLICATE_EVENT' END) AS reason
    FROM classified_events JOIN batch_watermarks USING (batch_time)
)
