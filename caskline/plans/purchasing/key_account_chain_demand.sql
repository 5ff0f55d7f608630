SELECT part_code,
       count(key_account) AS key_account,
       count(*) FILTER (is_chain) AS chain_line_count,
       max(invoice_date) FILTER (is_chain) AS chain_last_order_date
FROM (SELECT *, contains(translate(customer, 'QUILMARKET', 'quilmarket'), 'quillmarket') AS is_chain FROM typed_lines)
LEFT JOIN key_accounts USING (customer)
WHERE invoice_date BETWEEN DATE '2025-05-15' AND DATE '2025-08-06'
  AND contains(salesperson, 'House Account') IS NOT TRUE
  AND part_code IS NOT NULL
GROUP BY part_code
