-- uses: rep_productivity, clean_sales, clean_hcps, clean_prescriptions
SELECT rep_id, rep_name, territory_id, total_activities, positive_outcome_rate_pct,
       (SELECT coalesce(sum(revenue), 0) FROM clean_sales
        WHERE territory_id = r.territory_id AND year(sale_date) IN (2024, 2025)
       )::DECIMAL(24, 2) AS territory_sales_revenue,
       (SELECT coalesce(sum(total_value), 0) FROM clean_prescriptions JOIN clean_hcps USING (hcp_id)
        WHERE territory_id = r.territory_id
       )::DECIMAL(24, 2) AS territory_rx_value
FROM rep_productivity r
