-- uses: batch_detail_report, batch_summary
SELECT kafka_partition, kafka_offset, batch_id, batch_time, total_count, valid_count, invalid_count,
       '  ' || concat_ws(' ', status_mark, rpad(user_text, 12, ' '),
                         repeat(' ', 12 - length(amount_text)) || amount_text,
                         rpad(source_text, 10, ' '), rpad(valid_text, 10, ' '), rpad(reason_text, 25, ' '))
           AS report_line
FROM batch_detail_report JOIN batch_summary USING (batch_time)
