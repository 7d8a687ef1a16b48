-- Each captured hold's wait in days, and whether it is learned from or predicted.
SELECT id AS hold_id, epoch(capture_time - request_time) / 86400 AS days, capture_time < '2024-01-01' AS learned,
       request_time >= '2024-01-01' AS predicted
FROM hold_requests
WHERE capture_time >= request_time
