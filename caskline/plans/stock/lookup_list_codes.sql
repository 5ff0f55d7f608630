SELECT source, code, count(*) AS times_listed
FROM (
    SELECT 'unposted' AS source, read_code(invoice_number) AS code FROM unposted_invoices
    UNION ALL
    SELECT 'assortment_' || lower(list_name), read_code(part_code) FROM chain_assortments WHERE list_name IN ('A', 'B')
    UNION ALL
    SELECT 'specials', read_code(part_code) FROM monthly_specials
)
WHERE code IS NOT NULL
GROUP BY source, code
