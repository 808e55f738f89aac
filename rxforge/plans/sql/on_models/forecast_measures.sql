SELECT region, count(*) AS territory_count, sum(latest_actual_units) AS latest_actual_units,
       sum(total_forecasted_units) AS forecasted_units,
       sum(total_forecasted_revenue) AS forecasted_revenue,
       (SELECT sum(actual) FROM demand_forecasts) AS holdout_actual_units,
       (SELECT sum(predicted - actual) FROM demand_forecasts) AS variance_to_actuals
FROM territory_forecasts LEFT JOIN territories USING (territory_id) GROUP BY region
