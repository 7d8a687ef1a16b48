-- Activity events of the reporting days.
SELECT *, strftime(event_time, '%Y-%m') AS month
FROM action_events
WHERE event_time::DATE BETWEEN '2022-01-01' AND '2024-06-14'
