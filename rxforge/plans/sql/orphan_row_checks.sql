WITH known_territories AS (SELECT territory_id FROM territories),
known_hcps AS (SELECT hcp_id FROM hcp_master),
checks (check_name, child_rows, orphan_rows) AS (
    SELECT 'hcp_territory', count(*),
           count(*) FILTER (territory_id IS NULL OR territory_id NOT IN (FROM known_territories))
    FROM hcp_master
    UNION ALL
    SELECT 'sales_territory', count(*),
           count(territory_id) FILTER (territory_id NOT IN (FROM known_territories))
    FROM pharma_sales
    UNION ALL
    SELECT 'activity_territory', count(*),
           count(territory_id) FILTER (territory_id NOT IN (FROM known_territories))
    FROM rep_activity
    UNION ALL
    SELECT 'prescription_hcp', count(*),
           count(*) FILTER (hcp_id IS NULL OR hcp_id NOT IN (FROM known_hcps))
    FROM prescriptions
    UNION ALL
    SELECT 'activity_hcp', count(*), count(hcp_id) FILTER (hcp_id NOT IN (FROM known_hcps))
    FROM rep_activity
)
SELECT *, orphan_rows = 0 AS passed FROM checks
