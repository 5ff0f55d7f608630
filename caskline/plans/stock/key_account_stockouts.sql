SELECT customer, part_code,
       sum(qty_sold)::BIGINT AS units,
       max(invoice_date) AS last_order_date,
       account.salesperson,
       coalesce(arriving, 0) AS on_order
FROM typed_lines AS line
JOIN key_accounts USING (customer)
JOIN current_salesperson AS account USING (customer)
JOIN listed_products USING (part_code)
LEFT JOIN units_on_the_way USING (part_code)
WHERE invoice_date BETWEEN DATE '2025-05-15' AND DATE '2025-08-06'
  AND contains(line.salesperson, 'House Account') IS NOT TRUE
  AND qty_sold > 0 AND total_onhand <= 0
GROUP BY ALL
