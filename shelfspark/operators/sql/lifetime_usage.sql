-- Each copy's checkouts and renewals over its life, and its last live loan.
WITH latest AS (
    SELECT target_copy, xact_start::DATE AS last_use, u.shortname AS last_loan_branch
    FROM circulations l JOIN org_units u ON u.id = l.circ_lib
    WHERE NOT aged AND xact_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_copy ORDER BY xact_start DESC, l.id DESC) = 1
)
SELECT c.id AS copy_id,
       coalesce(legacy_circ_count, 0) + (
           SELECT count(*) FROM circulations l
           WHERE l.target_copy = c.id AND NOT phone_renewal AND NOT desk_renewal AND NOT opac_renewal) AS checkouts,
       (SELECT count(*) FROM circulations l
        WHERE l.target_copy = c.id AND (phone_renewal OR desk_renewal OR opac_renewal)) AS renewals,
       last_use, last_loan_branch
FROM copies c LEFT JOIN latest ON latest.target_copy = c.id
