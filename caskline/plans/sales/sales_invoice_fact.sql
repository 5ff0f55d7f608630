SELECT row_no, invoice_number, invoice_date, customer, account.salesperson,
       CASE WHEN is_credit THEN 99999 WHEN has_part_code THEN part_code ELSE 9999 END AS part_code,
       product_name, vendor_code, qty_sold,
       base_price, sold_for, cost, extended_price, extended_cost, total_gross_profit, margin,
       '' AS status
FROM typed_lines
JOIN current_salesperson AS account USING (customer)
