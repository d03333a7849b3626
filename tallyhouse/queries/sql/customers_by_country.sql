SELECT country, count(*) AS customers FROM build_customers GROUP BY ALL
