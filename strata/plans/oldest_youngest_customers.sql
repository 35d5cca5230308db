-- requires: star
SELECT first_name, last_name, birthdate, CAST(2025 - year(birthdate) AS INTEGER) AS age
FROM (
    SELECT 0 AS side, * FROM dim_customers WHERE birthdate = (SELECT min(birthdate) FROM dim_customers)
    UNION ALL
    SELECT 1 AS side, * FROM dim_customers WHERE birthdate = (SELECT max(birthdate) FROM dim_customers))
ORDER BY side, customer_key
