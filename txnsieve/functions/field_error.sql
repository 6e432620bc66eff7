CASE WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'MISSING_USER_ID'
     WHEN amount IS NULL THEN 'MISSING_AMOUNT'
     WHEN coalesce(trim(timestamp, ' '), '') = '' THEN 'MISSING_TIMESTAMP'
     WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP_FORMAT'
     WHEN amount NOT BETWEEN 1 AND 10000000 THEN 'INVALID_AMOUNT_RANGE'
     WHEN source NOT IN ('mobile', 'web', 'pos') THEN 'INVALID_SOURCE' END
