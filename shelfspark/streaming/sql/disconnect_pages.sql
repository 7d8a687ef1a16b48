-- The hours with an alert that were over at the time of the run.
-- uses: disconnect_alerts
SELECT *, TIMESTAMP '2024-06-17' AS raised_at
FROM disconnect_alerts
WHERE severity > 0 AND hour_start + INTERVAL 1 HOUR <= TIMESTAMP '2024-06-17'
