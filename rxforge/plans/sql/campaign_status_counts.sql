-- uses: campaign_outcomes
SELECT status, count(campaign_id) AS campaign_count
FROM (VALUES ('SUCCESS'), ('NEUTRAL'), ('FAILED')) AS grades (status)
LEFT JOIN campaign_outcomes USING (status) GROUP BY status
