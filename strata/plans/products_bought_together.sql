-- requires: silver
WITH baskets AS (
    SELECT sls_ord_num AS o, list(DISTINCT sls_prd_key) AS held FROM silver_sales
    WHERE sls_prd_key IN (SELECT prd_key FROM silver_products) GROUP BY 1
), single AS (SELECT o, unnest(held) AS p FROM baskets),
sizes AS (SELECT p, count(*) AS n FROM single GROUP BY 1)
SELECT a.p AS product_number_1, b.p AS product_number_2, count(*) AS orders_together, x.n AS orders_1, y.n AS orders_2,
    count(*) * (SELECT count(*) FROM baskets) / (x.n * y.n) AS lift
FROM single a JOIN single b ON a.o = b.o AND a.p < b.p JOIN sizes x ON x.p = a.p JOIN sizes y ON y.p = b.p
GROUP BY 1, 2, 4, 5
