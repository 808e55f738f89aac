WITH long AS (
    SELECT outlet_id, upper(drug_class) AS drug_name, try_strptime(datum, '%m/%d/%Y')::DATE AS week,
           if(isnan(units), NULL, units) AS units
    FROM (SELECT DISTINCT * FROM outlet_weekly_units) UNPIVOT INCLUDE NULLS (
        units FOR drug_class IN (m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06))
    WHERE regexp_full_match(datum, '\d\d?/\d\d?/\d{4}')
)
SELECT outlet_id, drug_name, date_trunc('month', week)::DATE AS year_month,
       coalesce(sum(units), 0) AS units_sold,
       count(DISTINCT week) FILTER (units IS NOT NULL) AS weeks
FROM long WHERE year(week) > 0 GROUP BY ALL
