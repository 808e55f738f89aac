-- uses: clean_sales
WITH cells AS (
    SELECT date_trunc('month', sale_date)::DATE AS sales_month, drug_name,
           sum(revenue)::DECIMAL(24, 2) AS total_revenue,
           sum(units_sold)::BIGINT AS total_units_sold,
           avg(revenue) AS avg_transaction, count(DISTINCT [territory_id]) AS active_territories,
           count(DISTINCT drug_name) AS active_brands, count(*) AS sales_transactions
    FROM clean_sales GROUP BY GROUPING SETS ((sales_month, drug_name), (sales_month))
)
SELECT cell.*,
       coalesce(cell.total_revenue / nullif(previous.total_revenue, 0) - 1, 0) AS revenue_mom,
       coalesce(cell.total_revenue / nullif(whole.total_revenue, 0), 0) AS brand_share
FROM cells cell
JOIN cells whole ON whole.sales_month = cell.sales_month AND whole.drug_name IS NULL
LEFT JOIN cells previous ON previous.sales_month = cell.sales_month - INTERVAL 1 MONTH
    AND previous.drug_name IS NOT DISTINCT FROM cell.drug_name
