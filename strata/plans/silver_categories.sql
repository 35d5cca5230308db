-- requires: silver
SELECT * FROM silver_categories
