-- uses: territory_scorecard
SELECT territory_id, territory_name, region, hcp_count, prescription_value AS total_rx_value,
       prescription_count AS total_prescriptions,
       round((prescription_value / hcp_count)::DECIMAL(38, 9), 2)::DOUBLE AS rx_value_per_hcp,
       round((prescription_count / hcp_count)::DECIMAL(38, 9), 2)::DOUBLE AS prescriptions_per_hcp
FROM (SELECT * REPLACE (nullif(hcp_count, 0) AS hcp_count) FROM territory_scorecard)
