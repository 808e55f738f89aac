-- uses: clean_campaigns
SELECT grouping(channel) = 1 AS is_total, channel, start_quarter,
       coalesce(sum(budget), 0)::DECIMAL(24, 2) AS total_budget,
       (coalesce(sum(revenue_after), 0) - coalesce(sum(revenue_before), 0))::DECIMAL(24, 2)
           AS incremental_revenue,
       (coalesce(sum(prescriptions_after), 0) - coalesce(sum(prescriptions_before), 0))::BIGINT
           AS rx_lift,
       coalesce(incremental_revenue / nullif(total_budget, 0), 0) AS roi_multiple,
       coalesce(rx_lift / nullif(sum(prescriptions_before), 0), 0) AS rx_lift_rate,
       coalesce(total_budget / nullif(sum(hcps_reached), 0), 0) AS cost_per_hcp_reached,
       coalesce(sum(hcps_reached) / nullif(sum(hcps_targeted), 0), 0) AS reach_rate,
       coalesce(incremental_revenue / nullif(sum(hcps_reached), 0), 0)
           AS incremental_revenue_per_hcp
FROM (SELECT *, date_trunc('quarter', start_date)::DATE AS start_quarter FROM clean_campaigns)
GROUP BY GROUPING SETS ((channel, start_quarter), ())
