-- uses: rep_features
WITH metrics AS (
    SELECT rep_id, unnest([1, 2, 3, 4, 5]) AS metric,
           unnest([0.15, 0.20, 0.20, 0.25, 0.20]) AS weight,
           unnest([total_activities, unique_hcps_covered, positive_outcome_rate,
                   est_rx_lift_per_visit, territory_rx_revenue]::DOUBLE[]) AS value
    FROM rep_features
), ranges AS (
    SELECT metric, min(value) AS low, max(value) AS high FROM metrics GROUP BY ALL
), scaled AS (
    SELECT *, round(if(low = high, 50, 100 * (value - low) / (high - low))::DECIMAL(18, 12), 2)
               AS score
    FROM metrics JOIN ranges USING (metric)
), scored AS (
    SELECT rep_id, list(score::DOUBLE ORDER BY metric) AS scores,
           (100 * round(sum(score * weight), 2))::BIGINT AS hundredths
    FROM scaled GROUP BY ALL
)
SELECT rep_id, rep_name, territory_id, scores[1] AS total_activities_score,
       scores[2] AS unique_hcps_covered_score, scores[3] AS positive_outcome_rate_score,
       scores[4] AS est_rx_lift_per_visit_score, scores[5] AS territory_rx_revenue_score,
       hundredths / 100 AS productivity_score,
       CASE WHEN hundredths <= quantile_cont(hundredths, 0.25) OVER () THEN 'Underperformer'
            WHEN hundredths <= quantile_cont(hundredths, 0.5) OVER () THEN 'Average'
            WHEN hundredths <= quantile_cont(hundredths, 0.75) OVER () THEN 'Above Average'
            ELSE 'Top Performer' END AS performance_tier
FROM rep_features JOIN scored USING (rep_id)
