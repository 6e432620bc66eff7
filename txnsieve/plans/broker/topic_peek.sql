-- uses: topic_texts
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY kafka_timestamp, kafka_partition, kafka_offset)::INTEGER
           AS message_number,
       kafka_partition, kafka_offset, kafka_timestamp, kafka_key, raw_json AS value_text
FROM topic_texts QUALIFY message_number <= 20
