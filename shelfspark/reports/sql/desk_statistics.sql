-- Checkouts and check-ins per checkout workstation, by month and by year.
-- uses: desk_loans
WITH events AS (
    SELECT library, workstation, unnest([xact_start, checkin_time]) AS moment, unnest([true, false]) AS outgoing
    FROM desk_loans
), periods AS (
    SELECT *, unnest([strftime(moment, '%Y'), strftime(moment, '%Y-%m')]) AS period FROM events WHERE moment IS NOT NULL
)
SELECT period, library, workstation, count(*) FILTER (outgoing) AS checkouts, count(*) FILTER (NOT outgoing) AS checkins
FROM periods
GROUP BY ALL
