-- uses: hcp_rfm_features
WITH cells AS (
    SELECT hcp_id, unnest([1, 2, 3, 4, 5, 6]) AS feature,
           unnest([recency, frequency, monetary, coalesce(avg_rx_value, 0), unique_drugs,
                   total_quantity]::DOUBLE[]) AS value
    FROM hcp_rfm_features
), scales AS (
    SELECT feature, avg(value) AS centre, stddev_pop(value) AS spread FROM cells GROUP BY ALL
), scored AS (
    SELECT hcp_id, list(coalesce((value - centre) / nullif(spread, 0), 0) ORDER BY feature) AS z
    FROM cells JOIN scales USING (feature) GROUP BY ALL
)
SELECT hcp_id, z[1] AS z_recency, z[2] AS z_frequency, z[3] AS z_monetary, z[4] AS z_avg_rx_value,
       z[5] AS z_unique_drugs, z[6] AS z_total_quantity
FROM scored
