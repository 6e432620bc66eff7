CASE WHEN timestamp SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ'
     THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') END
