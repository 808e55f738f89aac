-- uses: quota_attainment, clean_rep_activity
WITH effort AS (
    SELECT q.territory_id, region, actual_revenue, attainment_band, annual_quota,
           count(rep_id) AS activity_count, count(DISTINCT rep_id) AS active_reps
    FROM quota_attainment q
    LEFT JOIN clean_rep_activity a
        ON a.territory_id = q.territory_id AND year(activity_date) IN (2024, 2025)
    GROUP BY ALL
)
SELECT * EXCLUDE (annual_quota),
       actual_revenue / nullif(activity_count, 0) AS revenue_per_activity,
       median(activity_count) OVER () AS median_activity_count,
       activity_count > median_activity_count AND attainment_band = 'Below Quota'
           AND annual_quota IS NOT NULL AS flagged
FROM effort
