WITH hcps AS (
    SELECT t.region, s.segment, s.hcp_id, s.monetary, count(a.hcp_id) AS contacts,
           sum(a.duration_minutes) AS minutes
    FROM hcp_segments s LEFT JOIN territories t ON t.territory_id = s.territory_id
    LEFT JOIN rep_activity a ON a.hcp_id = s.hcp_id GROUP BY ALL
), cells AS (
    SELECT region, unnest(['Champions', 'Loyal HCPs', 'High Potential', 'At Risk', 'Low Value']) AS segment
    FROM (SELECT DISTINCT region FROM hcps)
), totals AS (
    SELECT c.region, c.segment, count(hcp_id) AS hcp_count,
           count(*) FILTER (contacts = 0) AS uncontacted_hcps, coalesce(sum(monetary), 0) AS rx_value,
           coalesce(sum(contacts), 0) AS contacts, coalesce(sum(minutes), 0) AS contact_minutes
    FROM cells c LEFT JOIN hcps h ON h.region IS NOT DISTINCT FROM c.region AND h.segment = c.segment
    GROUP BY c.region, c.segment
)
SELECT *, sum(hcp_count) OVER own AS region_hcps, sum(rx_value) OVER own AS region_rx_value,
       sum(contacts) OVER own AS region_contacts,
       coalesce(rx_value / nullif(sum(rx_value) OVER own, 0), 0) AS value_share,
       coalesce(contacts / nullif(sum(contacts) OVER own, 0), 0) AS effort_share
FROM totals WINDOW own AS (PARTITION BY region)
