-- uses: clean_hcps, clean_prescriptions
WITH specialties AS (
    SELECT territory_id, specialty, count(DISTINCT hcp_id) AS hcp_count,
           count(prescription_id) AS prescription_count,
           coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS prescription_value
    FROM clean_hcps LEFT JOIN clean_prescriptions USING (hcp_id) GROUP BY ALL
)
SELECT *,
       round((100 * prescription_value / nullif(sum(prescription_value) OVER territory, 0))
             ::DECIMAL(38, 9), 2)::DOUBLE
           AS territory_value_share_pct,
       rank() OVER (territory ORDER BY prescription_value DESC) AS specialty_rank_in_territory
FROM specialties WINDOW territory AS (PARTITION BY territory_id)
