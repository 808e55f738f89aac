-- uses: clean_sales
SELECT drug_name, round(min(unit_price))::BIGINT AS min_price,
       round(avg(unit_price)::DECIMAL(38, 9))::BIGINT AS avg_price,
       round(max(unit_price))::BIGINT AS max_price
FROM clean_sales GROUP BY ALL
