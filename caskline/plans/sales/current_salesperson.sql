SELECT customer,
       last(salesperson ORDER BY invoice_date NULLS FIRST, row_no) FILTER (salesperson IS NOT NULL) AS salesperson,
       first(salesperson ORDER BY invoice_date NULLS LAST, row_no) FILTER (salesperson IS NOT NULL)
           AS first_salesperson,
       min(invoice_date) AS first_order_date
FROM typed_lines
WHERE customer IS NOT NULL
GROUP BY customer
