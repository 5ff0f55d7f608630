SELECT customer, key_account
FROM customer_list
QUALIFY row_no = min(row_no) OVER (PARTITION BY customer) AND key_account IS NOT NULL
