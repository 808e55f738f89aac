-- uses: monthly_demand_panel
WITH all_months AS (
    SELECT drug_name, territory_id,
           unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE
               AS year_month
    FROM monthly_demand_panel GROUP BY drug_name, territory_id
), steps AS (
    SELECT drug_name, territory_id, revenue,
           100 * coalesce(revenue, 0) / nullif(lag(revenue) OVER by_month, 0) - 100 AS change
    FROM all_months LEFT JOIN monthly_demand_panel USING (drug_name, territory_id, year_month)
    WINDOW by_month AS (PARTITION BY drug_name, territory_id ORDER BY year_month)
)
SELECT drug_name, territory_id, count(*) AS months, count(*) - count(revenue) AS empty_months,
       count(change) AS changes,
       coalesce(round((avg(change))::DECIMAL(38, 9), 2)::DOUBLE, 0) AS avg_growth_pct
FROM steps GROUP BY ALL
