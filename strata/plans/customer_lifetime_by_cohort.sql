-- requires: star
WITH monthly AS (
    SELECT customer_key, date_trunc('month', order_date) AS m, sum(sales_amount) AS s
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY ALL
), firsts AS (SELECT customer_key, min(m) AS c FROM monthly GROUP BY ALL),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY ALL)
SELECT CAST(c AS DATE) AS cohort_month, CAST(m AS DATE) AS order_month,
    CAST(date_diff('month', c, m) AS INT) AS months_since_first,
    n AS cohort_customers, count(*) AS active_customers, CAST(sum(s) AS BIGINT) AS total_sales
FROM monthly JOIN firsts USING (customer_key) JOIN sizes USING (c)
GROUP BY c, m, n ORDER BY 1, 2
