-- Check-ins per hour, credited to every workstation of the receiving library.
SELECT u.name AS library, w.name AS workstation, xact_start::DATE AS start_date, hour(checkin_time)::INT AS hour,
       count(*) AS checkin_count
FROM circulations
JOIN org_units u ON u.id = checkin_lib
LEFT JOIN lookups w ON w.kind = 'workstation' AND w.owning_lib = checkin_lib
WHERE NOT aged AND checkin_time::DATE BETWEEN '2022-01-01' AND '2024-06-14'
GROUP BY ALL
