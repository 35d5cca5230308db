-- requires: star
SELECT * FROM fact_sales
