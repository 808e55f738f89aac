-- uses: clean_rep_activity, clean_hcps
WITH cells AS (
    SELECT territory_id, year(activity_date)::INT AS year, count(DISTINCT rep_id) AS total_reps,
           count(*) AS total_activities, count(DISTINCT [hcp_id]) AS unique_hcps_touched,
           avg(duration_minutes) AS avg_duration,
           count(*) FILTER (activity_type = 'Visit') AS total_visits,
           count(*) FILTER (activity_type = 'Phone Call') AS total_phone_calls,
           count(*) FILTER (activity_type = 'Virtual Meeting') AS total_virtual_meetings,
           count(*) FILTER (activity_type = 'Sample Drop') AS total_sample_drops,
           coalesce(sum(samples_left) FILTER (activity_type = 'Sample Drop'), 0)::BIGINT
               AS total_samples_distributed,
           avg(if(outcome = 'Positive', 1, 0)) AS positive_outcome_rate,
           coalesce(avg(if(outcome = 'Positive', 1, 0)) FILTER (activity_type = 'Sample Drop'), 0)
               AS positive_sample_outcome_rate
    FROM clean_rep_activity GROUP BY ALL
)
SELECT cells.*, coalesce(unique_hcps_touched / hcps, 0) AS hcp_coverage
FROM cells
LEFT JOIN (SELECT territory_id, count(*) AS hcps FROM clean_hcps GROUP BY ALL) USING (territory_id)
