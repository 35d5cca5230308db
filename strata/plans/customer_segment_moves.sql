-- requires: star
WITH dated AS (
    SELECT customer_key, date_trunc('month', order_date)::DATE AS month, sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM dated
), standing AS (
    SELECT m.month, d.customer_key, CASE WHEN date_diff('month', min(d.month), max(d.month)) < 12 THEN 'New'
        WHEN sum(sales_amount) <= 5000 THEN 'Regular' ELSE 'VIP' END AS segment
    FROM months m JOIN dated d ON d.month <= m.month GROUP BY ALL
)
SELECT now.month, before.segment AS from_segment, now.segment AS to_segment, count(*) AS customers
FROM standing now LEFT JOIN standing before
    ON before.customer_key = now.customer_key AND before.month = now.month - INTERVAL 1 MONTH
GROUP BY ALL
