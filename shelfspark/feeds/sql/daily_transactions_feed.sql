-- The events of the day before the run date.
-- uses: all_time_transactions_feed
SELECT * FROM all_time_transactions_feed
WHERE transaction_date = '2024-06-14' AND copy_id IN (SELECT id FROM copies WHERE create_date < '2024-06-15')
