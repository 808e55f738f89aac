-- uses: clean_rep_activity
SELECT rep_id,
       first(rep_name ORDER BY rep_name IS NULL, activity_id) AS rep_name,
       first(territory_id ORDER BY territory_id IS NULL, activity_id) AS territory_id
FROM clean_rep_activity GROUP BY rep_id
