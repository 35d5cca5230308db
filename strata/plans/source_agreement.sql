-- requires: silver
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
    CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid
