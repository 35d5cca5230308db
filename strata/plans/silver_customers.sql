-- requires: silver
SELECT * FROM silver_customers
