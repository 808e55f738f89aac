-- uses: clean_sales, clean_prescriptions, clean_hcps, monthly_sales_trend, brand_revenue_share
-- uses: territory_revenue_share
WITH all_months AS (
    SELECT unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE
               AS sales_month
    FROM monthly_sales_trend
), steps AS (
    SELECT 100 * coalesce(revenue, 0) / nullif(lag(revenue) OVER (ORDER BY sales_month), 0) - 100
               AS change
    FROM all_months LEFT JOIN monthly_sales_trend USING (sales_month)
)
SELECT coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue,
       (SELECT coalesce(round((avg(change))::DECIMAL(38, 9), 2)::DOUBLE, 0) FROM steps)
           AS revenue_growth_pct,
       (SELECT count(DISTINCT hcp_id) FROM clean_prescriptions) AS active_hcps,
       (SELECT count(*) FROM clean_hcps) AS total_hcps,
       (SELECT count(*) FROM clean_prescriptions) AS total_prescriptions,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold,
       (SELECT round((avg(revenue))::DECIMAL(38, 9), 2)::DOUBLE FROM territory_revenue_share)
           AS avg_revenue_per_territory,
       (SELECT first(drug_name ORDER BY revenue DESC, drug_name) FROM brand_revenue_share)
           AS top_drug_by_revenue,
       (SELECT first(territory_id ORDER BY revenue DESC, territory_id) FROM territory_revenue_share)
           AS top_territory_by_revenue,
       count(DISTINCT drug_name) AS n_drugs, count(DISTINCT territory_id) AS n_territories
FROM clean_sales
