-- requires: star
SELECT * FROM dim_customers
