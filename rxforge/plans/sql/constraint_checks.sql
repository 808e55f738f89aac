WITH cells (table_name, column_name, value) AS (
    SELECT 'drug_reference', 'drug_id', drug_id::TEXT FROM drug_reference
    UNION ALL SELECT 'drug_reference', 'brand_name', brand_name FROM drug_reference
    UNION ALL SELECT 'territories', 'territory_id', territory_id FROM territories
    UNION ALL SELECT 'territories', 'territory_name', territory_name FROM territories
    UNION ALL SELECT 'territories', 'region', region FROM territories
    UNION ALL SELECT 'hcp_master', 'hcp_id', hcp_id FROM hcp_master
    UNION ALL SELECT 'hcp_master', 'npi_number', npi_number::TEXT FROM hcp_master
    UNION ALL SELECT 'pharma_sales', 'sale_id', sale_id::TEXT FROM pharma_sales
    UNION ALL SELECT 'pharma_sales', 'sale_date',
        try_cast(if(sale_date >= '0001',
                   regexp_extract(sale_date, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE)::TEXT
        FROM pharma_sales
    UNION ALL SELECT 'rep_activity', 'activity_id', activity_id::TEXT FROM rep_activity
    UNION ALL SELECT 'rep_activity', 'rep_id', rep_id FROM rep_activity
    UNION ALL SELECT 'prescriptions', 'prescription_id', prescription_id FROM prescriptions
    UNION ALL SELECT 'promotion_campaigns', 'campaign_id', campaign_id FROM promotion_campaigns
), constraints (table_name, column_name, rules) AS (VALUES
    ('drug_reference', 'drug_id', ['not_null', 'unique']),
    ('drug_reference', 'brand_name', ['not_null']),
    ('territories', 'territory_id', ['not_null', 'unique']),
    ('territories', 'territory_name', ['not_null']),
    ('territories', 'region', ['not_null']),
    ('hcp_master', 'hcp_id', ['not_null', 'unique']),
    ('hcp_master', 'npi_number', ['unique']),
    ('pharma_sales', 'sale_id', ['not_null', 'unique']),
    ('pharma_sales', 'sale_date', ['not_null']),
    ('rep_activity', 'activity_id', ['not_null', 'unique']),
    ('rep_activity', 'rep_id', ['not_null']),
    ('prescriptions', 'prescription_id', ['not_null', 'unique']),
    ('promotion_campaigns', 'campaign_id', ['not_null', 'unique'])
), faults AS (
    SELECT table_name, column_name, count(*) - count(value) AS missing,
           count(value) - count(DISTINCT value) AS repeated
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, rule,
       coalesce(if(rule = 'unique', repeated, missing), 0) AS violations, violations = 0 AS passed
FROM (SELECT table_name, column_name, unnest(rules) AS rule FROM constraints)
LEFT JOIN faults USING (table_name, column_name)
