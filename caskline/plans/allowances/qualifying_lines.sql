SELECT *
FROM clean_invoice_lines AS line
WHERE invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  AND EXISTS (SELECT 1 FROM listed_rules AS terms WHERE terms.part_code = line.part_code AND qty_sold >= da_qty)
