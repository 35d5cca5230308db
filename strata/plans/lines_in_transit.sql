-- requires: silver
WITH moved AS (SELECT * FROM silver_sales WHERE sls_ship_dt >= sls_order_dt),
days AS (SELECT CAST(unnest(generate_series(min(sls_order_dt), max(sls_ship_dt), INTERVAL 1 DAY)) AS DATE) AS day FROM moved)
SELECT day, count(*) FILTER (sls_order_dt = day) AS ordered_lines, count(*) FILTER (sls_ship_dt = day) AS shipped_lines,
    count(*) FILTER (day >= sls_order_dt AND day < sls_ship_dt) AS open_lines,
    CAST(coalesce(sum(sls_sales) FILTER (day >= sls_order_dt AND day < sls_ship_dt), 0) AS BIGINT) AS open_sales
FROM days LEFT JOIN moved ON day BETWEEN sls_order_dt AND sls_ship_dt GROUP BY day
