-- uses: settled_origins
WITH hours AS (
    SELECT route, date_trunc('hour', written_at) AS written_hour, count(*) AS n,
           list_sort(list(floor((epoch_us(written_at) - epoch_us(kafka_timestamp)) / 1000)::BIGINT)) AS latencies
    FROM settled_origins GROUP BY ALL
)
SELECT route, written_hour, n AS message_count, len([ms FOR ms IN latencies IF ms <= 10000]) AS within_10s,
       len([ms FOR ms IN latencies IF ms <= 180000]) AS within_3min, latencies[(50 * n + 99) // 100] AS p50_ms,
       latencies[(95 * n + 99) // 100] AS p95_ms, latencies[(99 * n + 99) // 100] AS p99_ms, latencies[n] AS max_ms
FROM hours
