-- requires: star
SELECT * FROM dim_products
