-- uses: monthly_rollup
SELECT year_month, gmv,
       CAST(sum(gmv) OVER (ORDER BY year_month ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS gmv_cumulative
FROM monthly_rollup
