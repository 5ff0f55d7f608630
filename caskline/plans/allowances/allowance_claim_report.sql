SELECT DATE '2025-06-01' AS start_date, DATE '2025-06-30' AS end_date, vendor_code, vendor_name,
       invoice_date, invoice_number, customer, part_code, product_name, coalesce(vintage, 'na') AS vintage,
       qty_sold, sell_price, sold_for, invoice_count,
       floor(qty_sold * invoice_count / nullif(case_pack, 0))::BIGINT AS cases_sold,
       da_amount,
       (cases_sold * da_amount)::DECIMAL(38, 6) AS da_total,
       date_active, expiration,
       coalesce(sold_for <= sell_price, false) AS da_hit,
       coalesce(invoice_date BETWEEN date_active AND expiration, false) AS active
FROM allowance_qualifying_sales
JOIN listed_rules USING (part_code)
LEFT JOIN (
    SELECT vendor_code, first(vendor_name ORDER BY row_no) AS vendor_name FROM vendor_index GROUP BY vendor_code
) USING (vendor_code)
WHERE rule_rank = 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_number, product_name ORDER BY customer, part_code, invoice_date, qty_sold, sold_for
)
