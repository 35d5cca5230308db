-- requires: star
SELECT category, CAST(sum(cost) // nullif(count(cost), 0) AS BIGINT) AS avg_cost FROM dim_products GROUP BY category
ORDER BY avg_cost DESC NULLS LAST, category ASC NULLS FIRST
