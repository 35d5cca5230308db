-- requires: star
SELECT min(create_date) AS first_create_date, max(create_date) AS last_create_date,
    CAST(12 * (year(max(create_date)) - year(min(create_date))) + month(max(create_date)) - month(min(create_date)) AS INTEGER)
        AS range_months_create_date
FROM dim_customers
