-- uses: weekly_summary
SELECT row_number() OVER (ORDER BY week DESC, state, product NULLS LAST) AS row_no, *
FROM weekly_summary
QUALIFY row_no <= 10
