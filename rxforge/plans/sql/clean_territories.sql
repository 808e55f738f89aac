SELECT * EXCLUDE (line_no) REPLACE (
    if(assigned_rep_count < 0, 0, assigned_rep_count) AS assigned_rep_count,
    if(annual_quota < 0, 0, annual_quota)::DECIMAL(14, 2) AS annual_quota)
FROM territories
QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY line_no) = 1
