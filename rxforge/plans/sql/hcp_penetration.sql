-- uses: clean_rep_activity, clean_hcps
SELECT *, round((100 * contacted_hcps / nullif(total_hcps, 0))::DECIMAL(38, 9), 1)::DOUBLE
              AS penetration_pct
FROM (SELECT count(DISTINCT hcp_id) AS contacted_hcps,
             (SELECT count(*) FROM clean_hcps) AS total_hcps
      FROM clean_rep_activity)
