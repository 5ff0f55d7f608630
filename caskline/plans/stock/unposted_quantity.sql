SELECT part_code,
       coalesce(sum(qty_sold), 0)::BIGINT AS up_qty,
       count(*) AS line_count,
       last(product_name ORDER BY row_no) FILTER (product_name IS NOT NULL) AS product_name,
       last(invoice_date ORDER BY row_no) FILTER (invoice_date IS NOT NULL) AS invoice_date
FROM typed_lines
WHERE part_code IS NOT NULL AND read_code(invoice_number) IN (SELECT read_code(invoice_number) FROM unposted_invoices)
GROUP BY part_code
