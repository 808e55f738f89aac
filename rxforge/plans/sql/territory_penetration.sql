-- uses: clean_territories, clean_rep_activity
SELECT *, target_hcp_count - engaged_hcp_count AS hcp_gap_to_target,
       round((100 * engaged_hcp_count / nullif(target_hcp_count, 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS target_penetration_pct
FROM (SELECT territory_id, territory_name, region, target_hcp_count,
             count(DISTINCT hcp_id) AS engaged_hcp_count
      FROM clean_territories LEFT JOIN clean_rep_activity USING (territory_id) GROUP BY ALL)
