-- uses: clean_campaigns
SELECT channel, count(*) AS campaign_count, sum(budget)::DECIMAL(24, 2) AS total_budget,
       sum(revenue_after - revenue_before)::DECIMAL(24, 2) AS incremental_revenue,
       sum(prescriptions_after::BIGINT - prescriptions_before)::BIGINT AS incremental_prescriptions,
       round((incremental_revenue / nullif(total_budget, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS channel_roi_multiple,
       round((avg(100.0 * hcps_reached / nullif(hcps_targeted, 0)))::DECIMAL(38, 9), 2)::DOUBLE
           AS avg_reach_rate_pct
FROM clean_campaigns GROUP BY channel
