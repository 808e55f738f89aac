WITH cells (table_name, column_name, text) AS (
    SELECT 'pharma_sales', 'sale_date', sale_date FROM pharma_sales
    UNION ALL SELECT 'prescriptions', 'prescription_date', prescription_date FROM prescriptions
    UNION ALL SELECT 'rep_activity', 'activity_date', activity_date FROM rep_activity
    UNION ALL SELECT 'promotion_campaigns', 'start_date', start_date FROM promotion_campaigns
    UNION ALL SELECT 'promotion_campaigns', 'end_date', end_date FROM promotion_campaigns
    UNION ALL SELECT 'outlet_monthly_units', 'datum', datum FROM outlet_monthly_units
    UNION ALL SELECT 'outlet_weekly_units', 'datum', datum FROM outlet_weekly_units
), shaped AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN 'iso'
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?')
            THEN 'timestamp'
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'month_first'
    END AS shape FROM cells
), read AS (
    SELECT *, try_strptime(text[:10], ['%Y-%m-%d', '%m/%d/%Y'])::DATE AS day,
           coalesce(shape IS NOT NULL AND year(day) >= 1, false) AS is_real
    FROM shaped
)
SELECT table_name, column_name,
       CASE WHEN is_real THEN shape WHEN text <> '' THEN 'invalid' ELSE 'missing' END AS date_format,
       CASE WHEN is_real THEN day END AS standard_date, count(*) AS row_count
FROM read GROUP BY ALL
