WITH first_lines AS (
    SELECT prescription_id, hcp_id, drug_name, therapeutic_class,
           try_cast(if(prescription_date >= '0001',
                   regexp_extract(prescription_date, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE)
               AS prescription_date,
           if(quantity < 1, 1, quantity) AS quantity, unit_price
    FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY prescription_id ORDER BY line_no) = 1
)
SELECT *, (quantity * unit_price::DECIMAL(24, 2))::DECIMAL(24, 2) AS total_value
FROM first_lines
WHERE hcp_id IS NOT NULL AND drug_name IS NOT NULL AND prescription_date IS NOT NULL
