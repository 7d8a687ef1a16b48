-- The minutes with an alert that were over at the time of the run.
-- uses: null_response_bursts
SELECT *, TIMESTAMP '2024-06-17' AS raised_at
FROM null_response_bursts
WHERE severity > 0 AND minute_start + INTERVAL 1 MINUTE <= TIMESTAMP '2024-06-17'
