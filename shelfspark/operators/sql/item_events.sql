-- What happened to copies in the reporting days.
-- uses: all_item_events
SELECT * FROM all_item_events WHERE event_time::DATE BETWEEN '2022-01-01' AND '2024-06-14'
