-- requires: star
SELECT 'duplicate_customer_key' AS check_name,
    (SELECT count(*) FROM (SELECT customer_key FROM dim_customers GROUP BY customer_key HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_product_key',
    (SELECT count(*) FROM (SELECT product_key FROM dim_products GROUP BY product_key HAVING count(*) > 1))
UNION ALL SELECT 'customer_fanout',
    (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'product_fanout',
    (SELECT count(*) FROM (SELECT product_number FROM dim_products GROUP BY product_number HAVING count(*) > 1))
UNION ALL SELECT 'orphan_facts',
    (SELECT count(*) FROM fact_sales f
     WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
        OR f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL))
