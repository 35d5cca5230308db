-- requires: silver
SELECT * FROM silver_locations
