-- uses: clean_rep_activity, rep_directory, clean_hcps, clean_prescriptions
WITH effort AS (
    SELECT rep_id, count(activity_type) AS total_activities,
           count(*) FILTER (activity_type = 'Visit') AS total_visits,
           count(*) FILTER (activity_type = 'Phone Call') AS total_calls,
           count(*) FILTER (activity_type = 'Virtual Meeting') AS total_meetings,
           count(*) FILTER (activity_type = 'Sample Drop') AS total_sample_drops,
           count(DISTINCT hcp_id) AS unique_hcps_covered,
           round((avg(duration_minutes))::DECIMAL(38, 9), 1)::DOUBLE AS avg_duration,
           coalesce(sum(samples_left), 0)::BIGINT AS total_samples,
           count(*) FILTER (outcome = 'Positive') AS positive_outcomes,
           count(*) FILTER (outcome = 'Follow-up Required') AS followup_outcomes,
           count(DISTINCT activity_date) AS active_days
    FROM clean_rep_activity GROUP BY ALL
), base AS (
    SELECT territory_id, count(DISTINCT hcp_id) AS hcps, sum(total_value) AS value
    FROM clean_hcps LEFT JOIN clean_prescriptions USING (hcp_id) GROUP BY ALL
)
SELECT * EXCLUDE (hcps, value),
       round((coalesce(positive_outcomes / nullif(total_activities, 0), 0))
             ::DECIMAL(38, 9), 4)::DOUBLE
           AS positive_outcome_rate,
       round((total_activities / active_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_activities_per_day,
       coalesce(value, 0)::DECIMAL(24, 2) AS territory_rx_revenue,
       round((territory_rx_revenue / greatest(total_visits, 1) * positive_outcome_rate)
             ::DECIMAL(38, 9), 2)::DOUBLE
           AS est_rx_lift_per_visit,
       coalesce(hcps, 0) AS territory_total_hcps,
       round((100 * unique_hcps_covered / greatest(territory_total_hcps, 1))
             ::DECIMAL(38, 9), 2)::DOUBLE
           AS hcp_coverage_pct
FROM rep_directory JOIN effort USING (rep_id) LEFT JOIN base USING (territory_id)
