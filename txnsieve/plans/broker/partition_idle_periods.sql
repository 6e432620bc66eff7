-- uses: screened_events
WITH silences AS (
    SELECT kafka_partition, lag(batch_time) OVER (PARTITION BY kafka_partition ORDER BY batch_time) AS idle_from,
           batch_time AS idle_to
    FROM screened_events QUALIFY idle_to - idle_from > INTERVAL 3 MINUTE
)
SELECT silences.*, date_diff('second', idle_from, idle_to) // 10 - 1 AS empty_triggers,
       count(*) FILTER (other.kafka_partition <> silences.kafka_partition) AS other_messages
FROM silences LEFT JOIN screened_events AS other ON batch_time > idle_from AND batch_time < idle_to
GROUP BY ALL
