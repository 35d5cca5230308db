-- requires: star
SELECT DISTINCT category FROM dim_products
