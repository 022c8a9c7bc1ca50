-- uses: chosen_runs
-- Landed Part B rows of each claim year's chosen run.
SELECT l.*
FROM partb_landed l
WHERE EXISTS (
    SELECT 1 FROM chosen_runs c
    WHERE c.dataset = 'part_b' AND c.batch_id = l.batch_id AND c.claim_year = l.year
)
