-- uses: clean_sales, clean_prescriptions, clean_rep_activity
WITH facts (calendar_date, fact) AS (
    SELECT sale_date, 'sale' FROM clean_sales
    UNION ALL SELECT prescription_date, 'prescription' FROM clean_prescriptions
    UNION ALL SELECT activity_date, 'activity' FROM clean_rep_activity
), all_days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM facts
)
SELECT calendar_date, year(calendar_date)::INT AS year, quarter(calendar_date)::INT AS quarter,
       month(calendar_date)::INT AS month, (isodow(calendar_date) - 1)::INT AS day_of_week,
       date_trunc('month', calendar_date)::DATE AS month_start,
       count(*) FILTER (fact = 'sale') AS sale_count,
       count(*) FILTER (fact = 'prescription') AS prescription_count,
       count(*) FILTER (fact = 'activity') AS activity_count
FROM all_days LEFT JOIN facts USING (calendar_date) GROUP BY calendar_date
