-- uses: screened_events
SELECT coalesce(source, 'none') AS source_label, limit_seconds, count(*) AS event_count,
       count(*) FILTER (delay_seconds > limit_seconds) AS late_count, late_count / event_count AS late_share,
       coalesce(sum(amount) FILTER (delay_seconds > limit_seconds), 0) AS late_amount
FROM (SELECT *, unnest([30, 60, 120, 180, 300, 600, 3600]) AS limit_seconds FROM screened_events)
WHERE field_error IS NULL GROUP BY source_label, limit_seconds
