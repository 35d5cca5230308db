-- requires: silver
SELECT * FROM silver_sales
