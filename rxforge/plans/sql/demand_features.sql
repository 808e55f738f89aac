-- uses: monthly_demand_panel
SELECT *, month(year_month)::INT AS month, quarter(year_month)::INT AS quarter,
       year(year_month)::INT AS year, (isodow(year_month) - 1)::INT AS day_of_week,
       0 AS is_quarter_end,
       lag(units_sold, 1) OVER by_month AS lag_1,
       lag(units_sold, 3) OVER by_month AS lag_3,
       lag(units_sold, 6) OVER by_month AS lag_6,
       avg(units_sold) OVER (by_month ROWS 2 PRECEDING) AS rolling_mean_3,
       stddev_samp(units_sold) OVER (by_month ROWS 2 PRECEDING) AS rolling_std_3,
       (dense_rank() OVER (ORDER BY drug_name) - 1)::INT AS drug_encoded,
       (dense_rank() OVER (ORDER BY territory_id) - 1)::INT AS territory_encoded
FROM monthly_demand_panel
WINDOW by_month AS (PARTITION BY drug_name, territory_id ORDER BY year_month)
QUALIFY row_number() OVER by_month > 1
