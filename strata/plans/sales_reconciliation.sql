-- requires: star
WITH lines AS (
    SELECT f.sales_amount AS s, CASE WHEN f.order_date IS NULL THEN 'no_order_date' WHEN f.product_key IS NULL THEN 'no_product'
        WHEN coalesce(p.cost, 0) <= 0 THEN 'no_cost' ELSE 'product_report' END AS step
    FROM fact_sales f LEFT JOIN dim_products p USING (product_key)
), totals AS (
    SELECT (SELECT count(*) FROM crm_sales_details) AS n1, (SELECT coalesce(sum(sls_sales), 0) FROM crm_sales_details) AS s1,
        (SELECT count(*) FROM silver_sales) AS n2, (SELECT coalesce(sum(sls_sales), 0) FROM silver_sales) AS s2,
        (SELECT count(*) FROM lines) AS n3, (SELECT coalesce(sum(s), 0) FROM lines) AS s3
)
SELECT 'extract' AS step, n1 AS order_lines, CAST(s1 AS DOUBLE) AS sales_amount FROM totals
UNION ALL SELECT 'repair', n2 - n1, s2 - s1 FROM totals
UNION ALL SELECT 'repeated_match', n3 - n2, s3 - s2 FROM totals
UNION ALL SELECT wanted, CASE wanted WHEN 'product_report' THEN 1 ELSE -1 END * count(s.step),
    CASE wanted WHEN 'product_report' THEN 1 ELSE -1 END * coalesce(sum(s), 0)
FROM (VALUES ('no_order_date'), ('no_product'), ('no_cost'), ('product_report')) w(wanted) LEFT JOIN lines s ON s.step = wanted GROUP BY wanted
