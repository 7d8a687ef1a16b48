-- Totals of the daily transactions feeds over a range of run dates.
-- uses: all_time_transactions_feed
SELECT transaction_date + 1 AS run_date, transaction_type, transaction_branch, count(*) AS event_count,
       count(DISTINCT copy_id) AS copy_count
FROM all_time_transactions_feed JOIN copies ON id = copy_id
WHERE run_date BETWEEN '2024-04-01' AND '2024-06-17' AND create_date < run_date
GROUP BY ALL
