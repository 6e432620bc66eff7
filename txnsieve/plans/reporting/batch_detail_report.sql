-- uses: classified_events
SELECT kafka_partition, kafka_offset, batch_time, if(is_valid, chr(9989), chr(10060)) AS status_mark,
       coalesce(nullif(left(user_id, 12), ''), 'NULL') AS user_text,
       CASE WHEN amount IS NULL THEN 'NULL' WHEN NOT isfinite(amount) THEN amount::VARCHAR
            ELSE if(signbit(amount), '-', '')
                 || reverse(rtrim(regexp_replace(reverse(printf('%.0f', abs(amount))), '...', '\0,', 'g'), ','))
       END AS amount_text,
       coalesce(nullif(left(source, 10), ''), 'NULL') AS source_text, if(is_valid, 'True', 'False') AS valid_text,
       coalesce(left(error_reason, 25), '-') AS reason_text
FROM classified_events
