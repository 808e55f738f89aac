WITH valid_pages AS (
    SELECT page_no, json_extract(try_cast(body AS JSON), '$.results[*]') AS results
    FROM drug_api_pages
), listed AS (
    SELECT page_no, unnest(results) AS result, generate_subscripts(results, 1) AS result_no
    FROM valid_pages
), candidates AS (
    SELECT *, unnest(products) AS product, generate_subscripts(products, 1) AS product_no
    FROM (SELECT *, json_extract(result, '$.products[*]') AS products FROM listed)
)
SELECT nullif(product ->> '$.brand_name', '') AS brand_name,
       nullif(result ->> '$.openfda.generic_name[0]', '') AS generic_name,
       nullif(result ->> '$.openfda.manufacturer_name[0]', '') AS manufacturer,
       nullif(product ->> '$.dosage_form', '') AS product_type,
       nullif(if(json_type(product, '$.route') = 'ARRAY',
                 product ->> '$.route[0]', product ->> '$.route'), '') AS route,
       nullif(result ->> '$.openfda.pharm_class_epc[0]', '') AS pharm_class,
       page_no
FROM candidates WHERE brand_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand_name ORDER BY page_no, result_no, product_no) = 1
