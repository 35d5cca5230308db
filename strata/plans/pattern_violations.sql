SELECT * FROM crm_cust_info
WHERE regexp_matches(cst_firstname, '[0-9]') OR regexp_matches(cst_lastname, '[0-9]')
