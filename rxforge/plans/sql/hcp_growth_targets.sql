-- uses: clean_hcps, clean_prescriptions, clean_rep_activity
WITH valued AS (
    SELECT territory_id, hcp_id, specialty, tier,
           coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS rx_value
    FROM clean_hcps LEFT JOIN clean_prescriptions USING (hcp_id) GROUP BY ALL
), compared AS (
    SELECT *, median((100 * rx_value)::HUGEINT) OVER (PARTITION BY specialty, tier) AS median_cents,
           median_cents - (100 * rx_value)::HUGEINT AS headroom_cents
    FROM valued
)
SELECT territory_id,
       (row_number() OVER (PARTITION BY territory_id ORDER BY headroom_cents DESC, hcp_id))::INT
           AS position,
       hcp_id, specialty, tier, rx_value, median_cents / 100 AS peer_median,
       headroom_cents / 100 AS headroom,
       (SELECT max(activity_date) FROM clean_rep_activity WHERE hcp_id = compared.hcp_id)
           AS last_contact_date
FROM compared WHERE headroom_cents > 0 AND territory_id IS NOT NULL QUALIFY position <= 5
