-- The loans that repeat an earlier one of the same copy, patron, library and moment.
SELECT id AS loan_id, min(id) OVER (PARTITION BY target_copy, usr, circ_lib, xact_start) AS first_loan_id,
       target_copy AS copy_id, circ_lib, workstation AS workstation_id, xact_start::DATE AS day
FROM circulations
WHERE target_copy IS NOT NULL AND xact_start IS NOT NULL
QUALIFY id > first_loan_id
