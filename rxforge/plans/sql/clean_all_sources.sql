-- uses: clean_sales, clean_prescriptions, clean_rep_activity, clean_hcps, clean_territories
WITH counts (table_name, delivered, distinct_rows, kept) AS (
    SELECT 'pharma_sales', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sale_id) FROM pharma_sales)),
           (SELECT count(*) FROM clean_sales)
    FROM pharma_sales
    UNION ALL
    SELECT 'rep_activity', count(*),
           (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (activity_id) FROM rep_activity)),
           (SELECT count(*) FROM clean_rep_activity)
    FROM rep_activity
    UNION ALL
    SELECT 'prescriptions', count(*), count(DISTINCT prescription_id),
           (SELECT count(*) FROM clean_prescriptions)
    FROM prescriptions
    UNION ALL
    SELECT 'hcp_master', count(*), count(DISTINCT hcp_id), (SELECT count(*) FROM clean_hcps)
    FROM hcp_master
    UNION ALL
    SELECT 'territories', count(*), count(DISTINCT territory_id),
           (SELECT count(*) FROM clean_territories)
    FROM territories
    UNION ALL
    SELECT 'promotion_campaigns', count(*), count(*), count(*) FROM promotion_campaigns
)
SELECT table_name, delivered AS rows_before, delivered - distinct_rows AS rows_repeated,
       distinct_rows - kept AS rows_invalid, kept AS rows_after
FROM counts
