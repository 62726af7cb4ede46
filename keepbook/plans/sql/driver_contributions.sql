-- uses: contributions_by_run
SELECT * EXCLUDE (scored_at) FROM contributions_by_run WHERE scored_at = DATE '2026-06-30'
