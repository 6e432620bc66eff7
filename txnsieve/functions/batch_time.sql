time_bucket(INTERVAL 10 SECOND, kafka_timestamp) + INTERVAL 10 SECOND
