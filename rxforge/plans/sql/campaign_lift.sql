-- uses: clean_campaigns
SELECT campaign_id, campaign_name, drug_name, channel, budget,
       prescriptions_before, prescriptions_after,
       prescriptions_after::BIGINT - prescriptions_before AS incremental_prescriptions,
       round((100 * incremental_prescriptions / nullif(prescriptions_before, 0))
             ::DECIMAL(38, 9), 2)::DOUBLE
           AS prescription_lift_pct,
       revenue_before, revenue_after,
       (revenue_after - revenue_before)::DECIMAL(24, 2) AS incremental_revenue,
       round((incremental_revenue / nullif(budget, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS revenue_roi_multiple
FROM clean_campaigns
