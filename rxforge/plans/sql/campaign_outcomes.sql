-- uses: campaign_lift
SELECT campaign_id, drug_name, incremental_revenue / nullif(budget, 0) AS roi,
       round((100 * incremental_prescriptions / nullif(prescriptions_before, 0))
             ::DECIMAL(38, 9), 1)::DOUBLE
           AS rx_lift_pct,
       CASE WHEN budget = 0 THEN if(incremental_revenue > 0, 'SUCCESS', 'FAILED')
            WHEN 2 * incremental_revenue > budget THEN 'SUCCESS'
            WHEN 10 * incremental_revenue > -budget THEN 'NEUTRAL'
            ELSE 'FAILED' END AS status
FROM campaign_lift
