-- Whether each loan that is scored came back late.
SELECT id AS loan_id, coalesce(checkin_time > due_date, true) AS late
FROM circulations
WHERE xact_start >= '2024-01-01' AND due_date < '2024-06-17'
