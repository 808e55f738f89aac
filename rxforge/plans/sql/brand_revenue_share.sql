-- uses: clean_sales
SELECT *, round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS revenue_share_pct,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (SELECT drug_name, sum(revenue)::DECIMAL(24, 2) AS revenue FROM clean_sales GROUP BY ALL)
