SELECT upper(rtrim(prd_line)) AS product_line, prd_nm, count(*) AS row_count
FROM crm_prd_info WHERE upper(rtrim(prd_line)) IN ('M', 'R', 'S', 'T')
GROUP BY 1, 2
