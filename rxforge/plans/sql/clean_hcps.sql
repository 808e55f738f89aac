SELECT * EXCLUDE (line_no) REPLACE (
    coalesce(specialty, 'General Practice') AS specialty,
    coalesce(tier, 'Tier 3') AS tier,
    CASE WHEN years_experience < 0 THEN 0 WHEN years_experience > 60 THEN 60
         ELSE years_experience END AS years_experience)
FROM hcp_master
QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY line_no) = 1
