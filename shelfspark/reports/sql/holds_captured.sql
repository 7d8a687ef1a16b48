-- Holds captured per pickup library and day.
SELECT u.name AS library, capture_time::DATE AS capture_date, count(*) AS hold_count
FROM hold_requests JOIN org_units u ON u.id = pickup_lib
WHERE capture_date BETWEEN '2022-01-01' AND '2024-06-14'
GROUP BY ALL
