SELECT *, (SELECT count(*) FROM crm_cust_info) AS total_rows
FROM crm_cust_info
ORDER BY cst_id ASC NULLS FIRST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
         cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST, cst_create_date ASC NULLS FIRST
LIMIT 10
