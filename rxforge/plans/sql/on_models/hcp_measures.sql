WITH valued AS (
    SELECT hcp_id, count(total_value) AS valued_lines FROM prescriptions GROUP BY ALL
), everyone AS (
    SELECT nullif(sum(monetary), 0) FROM hcp_segments
)
SELECT specialty, tier, count(*) AS hcp_count, avg(frequency) AS avg_frequency,
       avg(recency) AS avg_recency, avg(monetary) AS avg_monetary, sum(monetary) AS total_rx_value,
       sum(monetary) / nullif(sum(valued_lines), 0) AS avg_rx_per_transaction,
       coalesce(sum(monetary) / (FROM everyone), 0) AS revenue_contribution,
       count(*) FILTER (segment = 'Champions') AS champions_count,
       count(*) FILTER (segment = 'At Risk') AS at_risk_count,
       count(*) FILTER (segment = 'At Risk') / count(*) AS at_risk_share,
       coalesce(sum(monetary) FILTER (segment = 'Champions') / (FROM everyone), 0)
           AS champion_revenue_share
FROM hcp_segments JOIN valued USING (hcp_id) GROUP BY specialty, tier
