-- uses: rep_effectiveness
SELECT (row_number() OVER (ORDER BY productivity_score DESC, rep_id))::INT AS position,
       rep_id, rep_name, territory_id, productivity_score, performance_tier
FROM rep_effectiveness QUALIFY position <= 10
