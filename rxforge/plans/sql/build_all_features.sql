-- uses: demand_features, clean_prescriptions, clean_rep_activity
SELECT 'demand_features' AS dataset, count(*) AS row_count,
       coalesce(sum(units_sold), 0)::BIGINT AS control_total
FROM demand_features
UNION ALL SELECT 'hcp_rfm_features', count(DISTINCT hcp_id), count(*) FROM clean_prescriptions
UNION ALL SELECT 'rep_features', count(DISTINCT rep_id), count(activity_type)
FROM clean_rep_activity
