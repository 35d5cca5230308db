-- requires: silver
SELECT 'customer' AS entity, CAST(c.cst_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM silver_customers c
LEFT JOIN silver_demographics d ON c.cst_key = d.cid
LEFT JOIN silver_locations l ON c.cst_key = l.cid
GROUP BY c.cst_id HAVING count(*) > 1
UNION ALL
SELECT 'product', p.prd_key, count(*)
FROM silver_products p LEFT JOIN silver_categories k ON p.prd_cat_id = k.id
WHERE p.prd_end_dt IS NULL
GROUP BY p.prd_key HAVING count(*) > 1
