-- Holds filled per month, by fulfilling and by pickup library.
SELECT strftime(fulfillment_time, '%Y-%m') AS month, u.name AS library,
       count(*) FILTER (u.id = fulfillment_lib) AS as_fulfiller, count(*) FILTER (u.id = pickup_lib) AS as_pickup
FROM hold_requests JOIN org_units u ON u.id IN (fulfillment_lib, pickup_lib)
WHERE fulfillment_time::DATE BETWEEN '2022-01-01' AND '2024-06-14'
GROUP BY ALL
