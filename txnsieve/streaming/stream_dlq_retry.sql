-- uses: dead_letters, letter_fixes
-- Attempt 0 is the letter as it was rejected.
WITH versions AS (
    SELECT kafka_partition, kafka_offset, NULL AS fix_id, NULL AS submitted_at, user_id, amount, timestamp, source
    FROM dead_letters
    UNION ALL FROM letter_fixes
), patched AS (
    SELECT kafka_partition, kafka_offset, submitted_at, count(fix_id) OVER so_far::INTEGER AS attempts,
           last_value(COLUMNS('^(user_id|amount|timestamp|source)$') IGNORE NULLS) OVER so_far
    FROM versions
    WINDOW so_far AS (PARTITION BY kafka_partition, kafka_offset ORDER BY submitted_at NULLS FIRST, fix_id)
), checked AS (
    SELECT *, {{field_error}} AS last_reason FROM (SELECT *, {{event_time}} AS event_time FROM patched)
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN last_reason IS NULL THEN 'recovered' WHEN attempts = 3 THEN 'parked' ELSE 'waiting' END AS status,
       attempts, last_reason, CASE WHEN status <> 'waiting' THEN submitted_at END AS settled_at
FROM checked
WINDOW letter AS (PARTITION BY kafka_partition, kafka_offset)
QUALIFY attempts = least(3, max(attempts) OVER letter, min(attempts) FILTER (last_reason IS NULL) OVER letter)
    AND (attempts > 0 OR last_reason IS NOT NULL)
