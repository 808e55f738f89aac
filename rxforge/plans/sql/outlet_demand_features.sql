-- uses: melt_monthly_units
WITH months AS (
    SELECT outlet_id, drug_name, date_trunc('month', sale_date)::DATE AS year_month,
           coalesce(sum(units_sold), 0) AS units_sold
    FROM (SELECT DISTINCT * FROM melt_monthly_units) GROUP BY ALL
)
SELECT *, month(year_month)::INT AS month, quarter(year_month)::INT AS quarter,
       year(year_month)::INT AS year,
       lag(units_sold, 1) OVER by_month AS lag_1,
       lag(units_sold, 3) OVER by_month AS lag_3,
       lag(units_sold, 6) OVER by_month AS lag_6,
       avg(units_sold) OVER (by_month ROWS 2 PRECEDING) AS rolling_mean_3,
       stddev_samp(units_sold) OVER (by_month ROWS 2 PRECEDING) AS rolling_std_3
FROM months
WINDOW by_month AS (PARTITION BY outlet_id, drug_name ORDER BY year_month)
QUALIFY row_number() OVER by_month > 1
