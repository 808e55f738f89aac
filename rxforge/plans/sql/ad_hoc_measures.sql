-- uses: clean_sales, clean_prescriptions, clean_rep_activity, clean_hcps, clean_territories
-- uses: clean_campaigns
-- The default cut: an overview by region and year. HCPs have no year, and campaigns no region.
WITH facts AS (
    SELECT territory_id, year(sale_date) AS year, revenue FROM clean_sales
    UNION ALL BY NAME
    SELECT territory_id, year(prescription_date) AS year, total_value
    FROM clean_prescriptions LEFT JOIN clean_hcps USING (hcp_id)
    UNION ALL BY NAME
    SELECT territory_id, year(activity_date) AS year, if(outcome = 'Positive', 1, 0) AS positive
    FROM clean_rep_activity
), cells AS (
    SELECT region, year::INT AS year, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue,
           coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS total_rx_value,
           count(positive) AS total_activities, coalesce(avg(positive), 0) AS positive_outcome_rate
    FROM facts LEFT JOIN clean_territories USING (territory_id) GROUP BY ALL
), regions AS (
    SELECT region AS hcp_region, count(*) AS hcps
    FROM clean_hcps LEFT JOIN clean_territories USING (territory_id) GROUP BY ALL
), campaign_years AS (
    SELECT year(start_date) AS year,
           (coalesce(sum(revenue_after), 0) - coalesce(sum(revenue_before), 0))
               / nullif(sum(budget), 0) AS roi
    FROM clean_campaigns GROUP BY ALL
)
SELECT region, cells.year, total_revenue, total_rx_value,
       coalesce(total_rx_value / hcps, 0) AS rx_value_per_hcp, total_activities,
       positive_outcome_rate, coalesce(roi, 0) AS roi_multiple
FROM cells
LEFT JOIN regions ON hcp_region IS NOT DISTINCT FROM region
LEFT JOIN campaign_years USING (year)
