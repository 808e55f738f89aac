-- uses: clean_campaigns
SELECT campaign_id, campaign_name, drug_name, channel, budget, hcps_targeted, hcps_reached,
       round((budget / nullif(hcps_reached, 0))::DECIMAL(38, 9), 2)::DOUBLE AS cost_per_hcp_reached,
       (revenue_after - revenue_before)::DECIMAL(24, 2) AS incremental_revenue,
       round((incremental_revenue / nullif(hcps_reached, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS incremental_revenue_per_hcp,
       round((100.0 * hcps_reached / nullif(hcps_targeted, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS reach_rate_pct
FROM clean_campaigns
