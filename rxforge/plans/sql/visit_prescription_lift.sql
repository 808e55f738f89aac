-- uses: clean_rep_activity, clean_prescriptions
WITH pairs AS (
    SELECT rep_id, activity_id, prescription_date - activity_date AS days_after, total_value
    FROM clean_rep_activity a
    LEFT JOIN clean_prescriptions p
        ON p.hcp_id = a.hcp_id AND abs(prescription_date - activity_date) <= 30
    WHERE activity_type = 'Visit' AND a.hcp_id IS NOT NULL
)
SELECT rep_id, count(DISTINCT activity_id) AS visits,
       count(*) FILTER (days_after < 0) AS rx_before, count(*) FILTER (days_after > 0) AS rx_after,
       coalesce(sum(total_value) FILTER (days_after < 0), 0)::DECIMAL(24, 2) AS value_before,
       coalesce(sum(total_value) FILTER (days_after > 0), 0)::DECIMAL(24, 2) AS value_after,
       (value_after - value_before) / visits AS lift_per_visit
FROM pairs GROUP BY rep_id
