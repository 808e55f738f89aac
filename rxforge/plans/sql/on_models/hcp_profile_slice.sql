-- The default selections.
SELECT hcp_id, specialty, tier, territory_id, segment, monetary, frequency, recency,
       row_number() OVER (ORDER BY monetary DESC, hcp_id) AS position
FROM hcp_segments
WHERE specialty IN ('Cardiology', 'Oncology', 'General Practice') AND tier IN ('Tier 1', 'Tier 2')
