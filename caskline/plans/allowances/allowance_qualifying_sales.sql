SELECT invoice_number, customer, part_code, product_name, invoice_date, qty_sold, sold_for, count(*) AS invoice_count
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM qualifying_lines)
WHERE invoice_number IS NOT NULL AND customer IS NOT NULL AND product_name IS NOT NULL AND sold_for IS NOT NULL
GROUP BY ALL
