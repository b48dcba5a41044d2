-- uses: monthly_spend
SELECT *,
       last(COLUMNS('.*_spend') IGNORE NULLS) OVER so_far::DOUBLE
           / nullif(lag(COLUMNS('.*_spend') IGNORE NULLS) OVER so_far, 0) - 1 AS "\0_pct_change"
FROM (SELECT month_of, acom_spend, dna_spend, dual_spend FROM monthly_spend)
WHERE month_of IS NOT NULL
WINDOW so_far AS (ORDER BY month_of)
