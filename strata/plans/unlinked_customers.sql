-- requires: silver
WITH numbers AS (
    SELECT DISTINCT 'erp_cust_az12' AS t, cid FROM silver_demographics UNION ALL SELECT DISTINCT 'erp_loc_a101', cid FROM silver_locations
), near AS (
    SELECT t, n.cid, c.cst_id, c.cst_key
    FROM numbers n LEFT JOIN silver_customers c
        ON levenshtein(n.cid, c.cst_key) = 1 AND NOT EXISTS (SELECT 1 FROM numbers k WHERE k.t = n.t AND k.cid = c.cst_key)
    WHERE n.cid NOT IN (SELECT cst_key FROM silver_customers WHERE cst_key IS NOT NULL)
)
SELECT t AS table_name, cid, cst_id, cst_key, count(cst_key) OVER (PARTITION BY t, cid) AS candidates FROM near
