-- uses: rep_productivity, clean_hcps
SELECT rep_id, rep_name, territory_id, territory_hcp_count, unique_hcps_touched AS hcp_covered,
       round((100 * hcp_covered / territory_hcp_count)::DECIMAL(38, 9), 2)::DOUBLE
           AS hcp_coverage_pct
FROM rep_productivity
JOIN (SELECT territory_id, count(*) AS territory_hcp_count FROM clean_hcps GROUP BY ALL)
    USING (territory_id)
WHERE unique_hcps_touched > 0
