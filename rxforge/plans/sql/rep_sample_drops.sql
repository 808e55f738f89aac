-- uses: clean_rep_activity
SELECT rep_id, rep_name, territory_id, count(*) AS sample_drop_events,
       sum(samples_left)::BIGINT AS total_samples_distributed,
       round((avg(samples_left))::DECIMAL(38, 9), 2)::DOUBLE AS avg_samples_per_drop,
       round((100 * count(*) FILTER (outcome = 'Positive') / count(*))::DECIMAL(38, 9), 2)::DOUBLE
           AS positive_sample_outcome_rate_pct
FROM clean_rep_activity WHERE activity_type = 'Sample Drop' GROUP BY ALL
