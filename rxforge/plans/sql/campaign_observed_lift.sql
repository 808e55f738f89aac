-- uses: clean_campaigns, clean_sales, clean_prescriptions
SELECT campaign_id, c.drug_name, days, sales_before, sales_during, rx_before, rx_during,
       100 * (sales_during - sales_before) / nullif(sales_before, 0) AS sales_lift_pct,
       100 * (rx_during - rx_before) / nullif(rx_before, 0) AS rx_lift_pct
FROM (SELECT *, (end_date - start_date + 1)::INT AS days FROM clean_campaigns
      WHERE drug_name IS NOT NULL AND end_date >= start_date) c,
LATERAL (
    SELECT coalesce(sum(if(sale_date < start_date, revenue, 0)), 0)::DECIMAL(24, 2) AS sales_before,
           coalesce(sum(if(sale_date < start_date, 0, revenue)), 0)::DECIMAL(24, 2) AS sales_during
    FROM clean_sales
    WHERE drug_name = c.drug_name AND sale_date BETWEEN start_date - days AND end_date),
LATERAL (
    SELECT count(if(prescription_date < start_date, 1, NULL)) AS rx_before,
           count(if(prescription_date < start_date, NULL, 1)) AS rx_during
    FROM clean_prescriptions
    WHERE drug_name = c.drug_name AND prescription_date BETWEEN start_date - days AND end_date)
