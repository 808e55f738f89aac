-- uses: clean_rep_activity
SELECT rep_id, rep_name, territory_id, count(*) AS total_activities,
       count(DISTINCT hcp_id) AS unique_hcps_touched,
       round((avg(duration_minutes))::DECIMAL(38, 9), 1)::DOUBLE AS avg_duration_minutes,
       count(*) FILTER (activity_type = 'Visit') AS visits,
       count(*) FILTER (activity_type = 'Phone Call') AS phone_calls,
       count(*) FILTER (activity_type = 'Virtual Meeting') AS virtual_meetings,
       round((100 * count(*) FILTER (outcome = 'Positive') / count(*))::DECIMAL(38, 9), 2)::DOUBLE
           AS positive_outcome_rate_pct
FROM clean_rep_activity GROUP BY ALL
