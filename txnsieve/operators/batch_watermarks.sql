-- uses: screened_events
-- Each batch with the newest event time of all earlier batches, and the watermark three minutes behind it.
SELECT batch_time, max(event_time) AS max_event_time,
       max(max(event_time)) OVER (ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
       newest - INTERVAL 3 MINUTE AS watermark
FROM screened_events GROUP BY batch_time
