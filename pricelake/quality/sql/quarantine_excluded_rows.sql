-- uses: row_verdicts
SELECT * FROM row_verdicts WHERE reason IS NOT NULL
