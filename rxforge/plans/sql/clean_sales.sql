WITH distinct_sales AS (
    SELECT min(sale_id) AS sale_id, sale_date, drug_name, territory_id, units_sold, unit_price,
           revenue
    FROM pharma_sales GROUP BY ALL
), typed AS (
    SELECT * REPLACE (
        try_cast(if(sale_date >= '0001',
                   regexp_extract(sale_date, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE) AS sale_date,
        if(units_sold < 0, 0, units_sold) AS units_sold,
        if(revenue < 0, 0, revenue)::DECIMAL(14, 2) AS revenue)
    FROM distinct_sales
)
SELECT * FROM typed WHERE sale_date IS NOT NULL AND drug_name IS NOT NULL AND revenue IS NOT NULL
