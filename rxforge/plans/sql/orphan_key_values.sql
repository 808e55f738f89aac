-- uses: clean_sales, clean_prescriptions, clean_rep_activity, clean_hcps, clean_territories
-- uses: clean_campaigns
WITH orphans (check_name, missing_value) AS (
    SELECT 'sales_territory', territory_id
    FROM clean_sales ANTI JOIN clean_territories USING (territory_id)
    UNION ALL SELECT 'hcp_territory', territory_id
    FROM clean_hcps ANTI JOIN clean_territories USING (territory_id)
    UNION ALL SELECT 'activity_territory', territory_id
    FROM clean_rep_activity ANTI JOIN clean_territories USING (territory_id)
    UNION ALL SELECT 'prescription_hcp', hcp_id
    FROM clean_prescriptions ANTI JOIN clean_hcps USING (hcp_id)
    UNION ALL SELECT 'activity_hcp', hcp_id
    FROM clean_rep_activity ANTI JOIN clean_hcps USING (hcp_id)
    UNION ALL SELECT 'prescription_drug', drug_name
    FROM clean_prescriptions ANTI JOIN clean_sales USING (drug_name)
    UNION ALL SELECT 'campaign_drug', drug_name
    FROM clean_campaigns ANTI JOIN clean_sales USING (drug_name)
)
SELECT check_name, missing_value, count(*) AS child_rows,
       check_name IN ('hcp_territory', 'activity_territory', 'prescription_hcp')
           OR (check_name = 'activity_hcp' AND missing_value IS NOT NULL) AS fails_gate
FROM orphans GROUP BY check_name, missing_value
