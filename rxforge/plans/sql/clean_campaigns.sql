SELECT * REPLACE (
    try_cast(if(start_date >= '0001',
                regexp_extract(start_date, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE) AS start_date,
    try_cast(if(end_date >= '0001',
                regexp_extract(end_date, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE) AS end_date,
    if(budget < 0, 0, budget)::DECIMAL(14, 2) AS budget,
    CASE WHEN hcps_reached IS NULL OR hcps_targeted < hcps_reached THEN hcps_targeted
         ELSE hcps_reached END AS hcps_reached)
FROM promotion_campaigns
