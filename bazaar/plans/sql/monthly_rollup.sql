-- uses: monthly_rollup
SELECT * FROM monthly_rollup
