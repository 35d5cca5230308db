-- requires: star
SELECT DISTINCT country FROM dim_customers
