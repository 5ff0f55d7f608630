WITH uses (kind, source_table, key_text) AS (
    SELECT 'product', 'stock_items', (read_code(part_code))::VARCHAR FROM stock_items
    UNION ALL SELECT 'product', 'invoice_lines', (read_code(part_code))::VARCHAR FROM invoice_lines
    UNION ALL SELECT 'product', 'open_pos', (read_code(part_code))::VARCHAR FROM open_pos
    UNION ALL SELECT 'product', 'po_history', (read_code(part_code))::VARCHAR FROM po_history
    UNION ALL SELECT 'product', 'allowance_rules', (read_code(part_code))::VARCHAR FROM allowance_rules
    UNION ALL SELECT 'product', 'chain_assortments', (read_code(part_code))::VARCHAR FROM chain_assortments
    UNION ALL SELECT 'product', 'vendor_status', (read_code(part_code))::VARCHAR FROM vendor_status
    UNION ALL SELECT 'product', 'monthly_specials', (read_code(part_code))::VARCHAR FROM monthly_specials
    UNION ALL SELECT 'customer', 'customer_list', customer FROM customer_list
    UNION ALL SELECT 'customer', 'invoice_lines', customer FROM invoice_lines
    UNION ALL SELECT 'vendor', 'vendor_index', vendor_code::VARCHAR FROM vendor_index
    UNION ALL SELECT 'vendor', 'invoice_lines', vendor_code::VARCHAR FROM invoice_lines
    UNION ALL SELECT 'vendor', 'stock_items', vendor_code::VARCHAR FROM stock_items
    UNION ALL SELECT 'vendor', 'allowance_rules', vendor_code::VARCHAR FROM allowance_rules
    UNION ALL SELECT 'invoice', 'invoice_lines', (read_code(invoice_number))::VARCHAR FROM invoice_lines
    UNION ALL SELECT 'invoice', 'unposted_invoices', (read_code(invoice_number))::VARCHAR FROM unposted_invoices
),
counted AS (
    SELECT kind, source_table, key_text, source_table = master AS is_master, count(*) AS row_count
    FROM uses
    JOIN (VALUES ('product', 'stock_items'), ('customer', 'customer_list'),
                 ('vendor', 'vendor_index'), ('invoice', 'invoice_lines')) AS masters (kind, master) USING (kind)
    WHERE key_text IS NOT NULL
    GROUP BY ALL
)
SELECT 'unknown_' || kind AS problem, source_table, key_text, row_count
FROM counted
QUALIFY NOT bool_or(is_master) OVER (PARTITION BY kind, key_text)
UNION ALL
SELECT 'repeated_key', source_table, key_text, row_count
FROM counted
WHERE is_master AND row_count > 1 AND kind <> 'invoice'
