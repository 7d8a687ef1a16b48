-- The week's lending per branch and title.
-- uses: holding_branches, clean_title_isbns
WITH live AS (
    SELECT *, xact_start > '2024-06-10 00:30:00' AS this_week FROM circulations WHERE NOT aged
), per_copy AS (
    SELECT branch_id, branch_code, b.id AS bib_id, c.status,
           (SELECT count(*) FROM live WHERE target_copy = c.id AND this_week) AS loans,
           (SELECT count(parent_circ) FROM live WHERE target_copy = c.id AND this_week) AS renewals,
           (SELECT count(*) FROM hold_requests
            WHERE current_copy = c.id AND pickup_lib = branch_id
              AND capture_time IS NOT NULL AND fulfillment_time IS NULL) AS holds,
           (SELECT count(*) FROM live WHERE target_copy = c.id AND checkin_time IS NULL AND xact_finish IS NULL) AS lent
    FROM copies c
    JOIN holding_branches ON branch_id = c.circ_lib
    JOIN call_numbers v ON v.id = c.call_number
    JOIN bib_records b ON b.id = v.record
    WHERE NOT c.deleted AND b.simple_record IS NOT NULL
)
SELECT branch_id, branch_code, bib_id, isbns, sum(loans)::BIGINT AS loans, sum(renewals)::BIGINT AS renewals,
       sum(holds)::BIGINT AS holds, count(*) AS copies, sum(lent)::BIGINT AS copies_out,
       count(*) FILTER (status = 9) AS copies_on_order, '06/17/2024' AS date_end
FROM per_copy JOIN clean_title_isbns USING (bib_id)
GROUP BY ALL
