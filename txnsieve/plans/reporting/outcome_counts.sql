-- uses: classified_events
SELECT route, coalesce(error_reason, 'VALID') AS outcome, count(*) AS message_count,
       coalesce(sum(amount) FILTER (amount BETWEEN 1 AND 10000000), 0) AS total_amount,
       count(*) / sum(count(*)) OVER () AS message_share
FROM classified_events GROUP BY route, outcome
