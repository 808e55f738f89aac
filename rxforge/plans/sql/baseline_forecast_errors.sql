-- uses: monthly_demand_panel
WITH scored AS (
    SELECT drug_name, units_sold, avg(units_sold) OVER (
               PARTITION BY drug_name, territory_id ORDER BY year_month
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prediction
    FROM monthly_demand_panel QUALIFY prediction IS NOT NULL
), errors AS (
    SELECT *, abs(units_sold - prediction) AS miss,
           units_sold - avg(units_sold) OVER (PARTITION BY drug_name) AS deviation
    FROM scored
)
SELECT drug_name, count(*) AS scored_rows, avg(miss) AS mae,
       avg(miss / nullif(units_sold, 0)) AS mape_nonzero,
       1 - sum(miss * miss) / nullif(sum(deviation * deviation), 0) AS r2,
       sum(units_sold)::BIGINT AS actual_units, sum(prediction) AS predicted_units
FROM errors GROUP BY ALL
