SELECT line.row_no, invoice_date, terms.vendor_code,
       floor(qty_sold / case_pack)::BIGINT AS cases,
       coalesce(cases * da_amount, 0) AS earned
FROM typed_lines AS line
JOIN listed_rules AS terms USING (part_code)
WHERE case_pack > 0
  AND invoice_date BETWEEN date_active AND expiration AND qty_sold >= da_qty AND sold_for <= sell_price
QUALIFY 1 = row_number() OVER (PARTITION BY line.row_no ORDER BY date_active DESC, terms.row_no)
