-- uses: rep_effectiveness
WITH scores AS (
    SELECT round(100 * productivity_score)::BIGINT AS hundredths FROM rep_effectiveness
), extent AS (
    SELECT if(min(hundredths) = max(hundredths), 50, 0) AS margin, min(hundredths) - margin AS low,
           max(hundredths) + margin - low AS width
    FROM scores HAVING count(*) > 0
)
SELECT bin::INT AS bin, (low + width * bin / 20) / 100 AS bin_start,
       (low + width * (bin + 1) / 20) / 100 AS bin_end,
       (SELECT count(*) FROM scores WHERE least((hundredths - low) * 20 // width, 19) = bin)
           AS rep_count
FROM (SELECT *, unnest(range(20)) AS bin FROM extent)
