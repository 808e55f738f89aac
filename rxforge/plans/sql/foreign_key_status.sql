-- uses: orphan_key_values
SELECT check_name, count(orphan.child_rows) AS missing_values,
       coalesce(sum(orphan.child_rows), 0)::BIGINT AS child_rows,
       coalesce(bool_or(orphan.fails_gate), false) AS fails_gate,
       if(missing_values = 0, 'PASS', 'FAIL') AS status
FROM (SELECT unnest(['sales_territory', 'hcp_territory', 'activity_territory', 'prescription_hcp',
                     'activity_hcp', 'prescription_drug', 'campaign_drug']) AS check_name)
LEFT JOIN orphan_key_values orphan USING (check_name)
GROUP BY check_name
