-- Each stock-holding branch with its address and active patrons.
-- uses: holding_branches, active_patron_counts
SELECT branch_id, 'CONS' AS system_code, branch_code, branch_name, postal_code, address,
       coalesce(user_count, 0) AS user_count, '06/17/2024' AS date_end
FROM holding_branches LEFT JOIN active_patron_counts ON home_ou = branch_id
