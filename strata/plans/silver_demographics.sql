-- requires: silver
SELECT * FROM silver_demographics
