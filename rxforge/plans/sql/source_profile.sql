-- uses: clean_sales, clean_prescriptions, clean_hcps, clean_territories, clean_campaigns
-- uses: clean_rep_activity, rep_directory
WITH dates (attribute, day) AS (
    SELECT 'pharma_sales.sale_date', sale_date FROM clean_sales
    UNION ALL SELECT 'prescriptions.prescription_date', prescription_date FROM clean_prescriptions
    UNION ALL SELECT 'rep_activity.activity_date', activity_date FROM clean_rep_activity
), cells (attribute, value) AS (
    SELECT 'pharma_sales.drug_name', drug_name FROM clean_sales
    UNION ALL SELECT 'territories.region', region FROM clean_territories
    UNION ALL SELECT 'hcp_master.specialty', specialty FROM clean_hcps
    UNION ALL SELECT 'hcp_master.tier', tier FROM clean_hcps
    UNION ALL SELECT 'hcp_master.state', state FROM clean_hcps
    UNION ALL SELECT 'hcp_master.territory_id', territory_id FROM clean_hcps
    UNION ALL SELECT 'rep_activity.activity_type', activity_type FROM clean_rep_activity
    UNION ALL SELECT 'rep_activity.outcome', outcome FROM clean_rep_activity
    UNION ALL SELECT 'prescriptions.therapeutic_class', therapeutic_class FROM clean_prescriptions
    UNION ALL SELECT 'promotion_campaigns.channel', channel FROM clean_campaigns
    UNION ALL SELECT 'reps.territory_id', territory_id FROM rep_directory
    UNION ALL SELECT attribute, day::TEXT FROM dates
    QUALIFY day IN (min(day) OVER (PARTITION BY attribute), max(day) OVER (PARTITION BY attribute))
)
SELECT attribute, value, count(*) AS occurrences FROM cells GROUP BY ALL
