-- The holds waiting at the start of each day, per pickup library.
SELECT midnight::DATE AS day, pickup_lib, count(*) AS waiting, count(DISTINCT requestor) AS requestors
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-06-17', INTERVAL 1 DAY) AS days(midnight)
JOIN hold_requests
  ON request_time < midnight AND midnight < least(cancel_time, capture_time, fulfillment_time, TIMESTAMP 'infinity')
WHERE pickup_lib IS NOT NULL
GROUP BY ALL
