-- uses: clean_sales
WITH months AS (
    SELECT date_trunc('month', sale_date)::DATE AS sales_month,
           sum(revenue)::DECIMAL(24, 2) AS revenue, sum(units_sold)::BIGINT AS units_sold
    FROM clean_sales GROUP BY ALL
)
SELECT *,
       round((100 * revenue / nullif(lag(revenue) OVER by_month, 0) - 100)
             ::DECIMAL(38, 9), 2)::DOUBLE
           AS revenue_mom_growth_pct,
       round((100 * units_sold / nullif(lag(units_sold) OVER by_month, 0) - 100)
             ::DECIMAL(38, 9), 2)::DOUBLE
           AS units_mom_growth_pct
FROM months WINDOW by_month AS (ORDER BY sales_month)
