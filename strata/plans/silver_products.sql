-- requires: silver
SELECT * FROM silver_products
