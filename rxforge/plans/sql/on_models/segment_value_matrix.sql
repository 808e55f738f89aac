SELECT segment, (2 ** floor(log2(frequency)))::BIGINT AS frequency_from,
       if(monetary >= 1, 2 ** floor(log2(greatest(monetary, 1))), 0)::BIGINT AS monetary_from,
       count(*) AS hcp_count, sum(monetary) AS total_revenue
FROM hcp_segments GROUP BY ALL
