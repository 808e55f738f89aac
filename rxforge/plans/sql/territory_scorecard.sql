-- uses: clean_territories, clean_sales, clean_hcps, clean_prescriptions, clean_rep_activity
SELECT t.territory_id, territory_name, region, sold.*, prescribed.*, base.*, contacted.*
FROM clean_territories t,
LATERAL (SELECT coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS sales_revenue,
                coalesce(sum(units_sold), 0)::BIGINT AS units_sold
         FROM clean_sales WHERE territory_id = t.territory_id) sold,
LATERAL (SELECT coalesce(sum(total_value), 0)::DECIMAL(24, 2) AS prescription_value,
                count(*) AS prescription_count
         FROM clean_prescriptions JOIN clean_hcps USING (hcp_id)
         WHERE territory_id = t.territory_id) prescribed,
LATERAL (SELECT count(*) AS hcp_count FROM clean_hcps WHERE territory_id = t.territory_id) base,
LATERAL (SELECT count(*) AS activity_count, count(DISTINCT rep_id) AS active_reps
         FROM clean_rep_activity WHERE territory_id = t.territory_id) contacted
