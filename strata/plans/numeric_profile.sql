SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name,
    CAST(min(prd_cost) AS DOUBLE) AS min_value, avg(prd_cost) AS mean_value,
    CAST(quantile_cont(prd_cost, 0.5) AS DOUBLE) AS median_value, stddev_samp(prd_cost) AS stddev_value,
    CAST(max(prd_cost) AS DOUBLE) AS max_value
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details', 'sls_quantity', CAST(min(sls_quantity) AS DOUBLE),
    CAST(sum(sls_quantity) // nullif(count(sls_quantity), 0) AS DOUBLE), CAST(NULL AS DOUBLE),
    stddev_samp(sls_quantity), CAST(max(sls_quantity) AS DOUBLE)
FROM crm_sales_details
