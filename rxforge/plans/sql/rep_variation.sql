-- uses: clean_rep_activity
WITH per_rep AS (
    SELECT count(activity_type)::DOUBLE AS activities,
           count(DISTINCT hcp_id)::DOUBLE AS unique_hcps,
           count(*) FILTER (outcome = 'Positive') / count(*) AS positive_rate
    FROM clean_rep_activity GROUP BY rep_id
)
SELECT metric, min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM per_rep UNPIVOT (value FOR metric IN (activities, unique_hcps, positive_rate)) GROUP BY ALL
