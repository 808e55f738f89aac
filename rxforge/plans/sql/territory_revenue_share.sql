-- uses: clean_sales
SELECT *, round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(38, 9), 1)::DOUBLE
           AS revenue_share_pct
FROM (SELECT territory_id, sum(revenue)::DECIMAL(24, 2) AS revenue
      FROM clean_sales WHERE territory_id IS NOT NULL GROUP BY ALL)
