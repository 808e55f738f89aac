-- uses: clean_prescriptions, clean_hcps
WITH behaviour AS (
    SELECT hcp_id, (max(max(prescription_date)) OVER () - max(prescription_date))::INT AS recency,
           count(*) AS frequency, coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS monetary,
           round((avg(total_value))::DECIMAL(38, 9), 2)::DOUBLE AS avg_rx_value,
           count(DISTINCT drug_name) AS unique_drugs,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           (max(prescription_date) - min(prescription_date))::INT AS prescription_span
    FROM clean_prescriptions GROUP BY hcp_id
)
SELECT behaviour.*, specialty, tier, years_experience, territory_id
FROM behaviour LEFT JOIN clean_hcps USING (hcp_id)
