-- uses: monthly_demand_panel
WITH months AS (
    SELECT drug_name,
           unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE AS year_month
    FROM monthly_demand_panel GROUP BY drug_name
), units AS (
    SELECT drug_name, year_month, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
    FROM months LEFT JOIN monthly_demand_panel USING (drug_name, year_month) GROUP BY ALL
), trends AS (
    SELECT a.drug_name, a.year_month, a.units_sold, CASE WHEN count(*) = 13 THEN sum(
               b.units_sold * if(abs(date_diff('month', a.year_month, b.year_month)) = 6, 1, 2)
           ) / 24 END AS trend
    FROM units a JOIN units b
      ON a.drug_name = b.drug_name AND abs(date_diff('month', a.year_month, b.year_month)) <= 6
    GROUP BY ALL
), factors AS (
    SELECT drug_name, month(year_month) AS month, avg(units_sold / trend) AS factor
    FROM trends WHERE trend > 0 GROUP BY ALL
), indices AS (
    SELECT drug_name, month, factor / nullif(avg(factor) OVER drug, 0) AS seasonal_index
    FROM factors WINDOW drug AS (PARTITION BY drug_name) QUALIFY count(*) OVER drug = 12
)
SELECT t.*, seasonal_index, units_sold / nullif(seasonal_index, 0) AS adjusted_units
FROM trends t LEFT JOIN indices i ON i.drug_name = t.drug_name AND i.month = month(t.year_month)
