-- uses: check_runs
SELECT * EXCLUDE (complete, tries) FROM check_runs WHERE complete
