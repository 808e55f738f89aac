WITH long AS (
    SELECT outlet_id, try_cast(if(datum >= '0001',
                   regexp_extract(datum, '^\d{4}-\d\d-\d\d$'), NULL) AS DATE) AS sale_date,
           upper(drug_class) AS drug_name, 'KAGGLE-MONTHLY' AS territory_id,
           if(isnan(units), NULL, units) AS units_sold
    FROM outlet_monthly_units UNPIVOT INCLUDE NULLS (
        units FOR drug_class IN (m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06))
)
SELECT *, 1::DOUBLE AS unit_price, if(units_sold < 0, 0, units_sold) AS revenue
FROM long WHERE sale_date IS NOT NULL
