-- uses: territory_scorecard, clean_hcps, clean_rep_activity
WITH engaged AS (
    SELECT territory_id, count(*) AS engaged_hcps
    FROM clean_hcps SEMI JOIN clean_rep_activity USING (hcp_id) GROUP BY ALL
)
SELECT CASE grouping(region, territory_id) WHEN 0 THEN 'territory' WHEN 1 THEN 'region'
            ELSE 'total' END AS level,
       region, territory_id, coalesce(sum(sales_revenue), 0)::DECIMAL(24, 2) AS total_revenue,
       coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold,
       coalesce(sum(t.hcp_count), 0)::BIGINT AS hcp_count,
       coalesce(sum(prescription_value), 0)::DECIMAL(24, 2) AS total_rx_value,
       coalesce(sum(t.prescription_count), 0)::BIGINT AS prescription_count,
       coalesce(sum(prescription_value) / nullif(sum(t.hcp_count), 0), 0) AS rx_value_per_hcp,
       coalesce(sum(engaged_hcps) / nullif(sum(t.hcp_count), 0), 0) AS target_penetration
FROM territory_scorecard t LEFT JOIN engaged USING (territory_id)
GROUP BY ROLLUP (region, territory_id)
