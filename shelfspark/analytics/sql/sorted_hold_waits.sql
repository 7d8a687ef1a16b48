-- Each pickup library's waits from request to capture in whole seconds, ascending.
SELECT pickup_lib, list_sort(list(floor(epoch(capture_time - request_time))::BIGINT)) AS waits
FROM hold_requests
WHERE pickup_lib IS NOT NULL AND capture_time >= request_time
GROUP BY ALL
