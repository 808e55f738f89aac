SELECT therapeutic_class, drug_name, count(*) AS prescription_count,
       count(DISTINCT hcp_id) AS prescriber_count,
       coalesce(sum(total_value), 0) AS total_rx_value, avg(total_value) AS avg_rx_per_transaction,
       coalesce(sum(total_value) FILTER (segment = 'Champions'), 0) AS champions_value,
       coalesce(sum(total_value) FILTER (segment = 'Loyal HCPs'), 0) AS loyal_value,
       coalesce(sum(total_value) FILTER (segment = 'High Potential'), 0) AS high_potential_value,
       coalesce(sum(total_value) FILTER (segment = 'At Risk'), 0) AS at_risk_value,
       coalesce(sum(total_value) FILTER (segment = 'Low Value'), 0) AS low_segment_value
FROM prescriptions JOIN hcp_segments USING (hcp_id) GROUP BY ALL
