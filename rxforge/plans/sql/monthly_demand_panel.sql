-- uses: clean_sales
SELECT drug_name, territory_id, date_trunc('month', sale_date)::DATE AS year_month,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, sum(revenue)::DECIMAL(24, 2) AS revenue,
       count(*) AS n_transactions, avg(unit_price) AS avg_unit_price
FROM clean_sales WHERE territory_id IS NOT NULL GROUP BY ALL
