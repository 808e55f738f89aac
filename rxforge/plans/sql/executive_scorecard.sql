-- uses: clean_sales
SELECT sum(revenue)::DECIMAL(24, 2) AS total_revenue, sum(units_sold)::BIGINT AS total_units_sold,
       count(*) AS sales_transactions, count(DISTINCT territory_id) AS active_territories,
       count(DISTINCT drug_name) AS active_brands,
       round((avg(unit_price))::DECIMAL(38, 9), 2)::DOUBLE AS avg_unit_price
FROM clean_sales
