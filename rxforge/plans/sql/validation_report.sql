-- uses: clean_all_sources, foreign_key_status, monthly_sales_trend, territory_revenue_share
-- uses: campaign_outcomes, clean_hcps, clean_rep_activity
SELECT 'rows' AS section, table_name AS item, rows_after::DOUBLE AS value FROM clean_all_sources
UNION ALL SELECT 'missing_keys', check_name, missing_values FROM foreign_key_status
UNION ALL SELECT 'monthly_revenue', strftime(sales_month, '%Y-%m'), revenue FROM monthly_sales_trend
UNION ALL
SELECT 'monthly_change_pct', strftime(sales_month, '%Y-%m'),
       round((100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(38, 9), 1)::DOUBLE
FROM (SELECT *, lag(revenue) OVER (ORDER BY sales_month) AS previous FROM monthly_sales_trend)
UNION ALL SELECT 'territory_share_pct', territory_id, revenue_share_pct FROM territory_revenue_share
UNION ALL SELECT 'hcp_tier', tier, count(*) FROM clean_hcps GROUP BY tier
UNION ALL
SELECT 'hcp_penetration_pct', 'all',
       round((100 * count(DISTINCT hcp_id) / nullif((SELECT count(*) FROM clean_hcps), 0))
             ::DECIMAL(38, 9), 1)::DOUBLE
FROM clean_rep_activity
UNION ALL
SELECT 'campaign_status', status, count(campaign_id)
FROM (SELECT unnest(['SUCCESS', 'NEUTRAL', 'FAILED']) AS status)
LEFT JOIN campaign_outcomes USING (status) GROUP BY status
