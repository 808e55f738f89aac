-- uses: hcp_rfm_features
SELECT hcp_id, monetary, row_number() OVER by_value AS position,
       (sum(monetary) OVER by_value)::DECIMAL(24, 2) AS running_value,
       row_number() OVER by_value / count(*) OVER () AS running_hcp_share,
       sum(monetary) OVER by_value / nullif(sum(monetary) OVER (), 0) AS running_value_share
FROM hcp_rfm_features WINDOW by_value AS (ORDER BY monetary DESC, hcp_id)
