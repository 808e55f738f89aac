-- uses: clean_sales
WITH first_entries AS (
    FROM drug_reference QUALIFY row_number() OVER (PARTITION BY brand_name ORDER BY drug_id) = 1
), totals AS (
    SELECT brand_name IS NOT NULL AS in_catalog, manufacturer, pharm_class,
           count(DISTINCT drug_name) AS brands, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
           sum(revenue)::DECIMAL(24, 2) AS revenue
    FROM clean_sales LEFT JOIN first_entries ON drug_name = brand_name GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share FROM totals
