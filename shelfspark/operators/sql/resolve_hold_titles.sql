-- The title that each waiting hold is for.
-- uses: holds_open_as_of, hold_titles_by_cut_off
SELECT hold_id, hold_type, target, pickup_lib, title_id AS bib_id
FROM hold_titles_by_cut_off SEMI JOIN holds_open_as_of USING (hold_id)
WHERE daily AND title_id IS NOT NULL
