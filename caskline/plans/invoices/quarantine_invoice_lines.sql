SELECT row_no, reason
FROM (
    SELECT row_no, unnest([
        CASE WHEN coalesce(raw.invoice_number, '') = '' THEN 'no_invoice_number' END,
        CASE WHEN coalesce(raw.customer, '') = '' THEN 'no_customer' END,
        CASE WHEN coalesce(raw.part_code, '') = '' THEN 'no_part_code' END,
        CASE WHEN raw.part_code NOT IN ('', 'DA') AND typed.part_code IS NULL THEN 'bad_part_code' END,
        CASE WHEN typed.invoice_date IS NULL THEN 'bad_date' END,
        CASE WHEN raw.qty_sold IS NULL THEN 'no_quantity' END,
        CASE WHEN raw.base_price <> '' AND typed.base_price IS NULL
               OR raw.sold_for <> '' AND typed.sold_for IS NULL
               OR raw.cost <> '' AND typed.cost IS NULL
               OR raw.extended_price <> '' AND typed.extended_price IS NULL
               OR raw.extended_cost <> '' AND typed.extended_cost IS NULL
               OR raw.total_gross_profit <> '' AND typed.total_gross_profit IS NULL THEN 'bad_amount' END,
        CASE WHEN abs(typed.qty_sold * typed.sold_for - typed.extended_price) > 0.01 THEN 'extension_mismatch' END
    ]) AS reason
    FROM invoice_lines AS raw
    JOIN typed_lines AS typed USING (row_no)
)
WHERE reason IS NOT NULL
