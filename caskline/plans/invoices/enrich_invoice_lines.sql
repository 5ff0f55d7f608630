SELECT line.row_no, invoice_number, invoice_date, line.customer, salesperson, line.part_code, qty_sold,
       extended_price, key_account, case_pack, vendor_name, category_name, sub_category_name
FROM typed_lines AS line
LEFT JOIN key_accounts USING (customer)
LEFT JOIN product_records USING (part_code)
WHERE has_part_code
