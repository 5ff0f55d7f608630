SELECT invoice_number, product_name, part_code, invoice_date, qty_sold, cases_sold,
       terms.row_no AS rule_row_no, terms.vendor_code, terms.da_amount,
       (cases_sold * terms.da_amount)::DECIMAL(38, 6) AS da_total,
       coalesce(sold_for <= terms.sell_price, false) AS da_hit,
       coalesce(invoice_date BETWEEN terms.date_active AND terms.expiration, false) AS active
FROM allowance_claim_report
JOIN listed_rules AS terms USING (part_code)
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_number, product_name
    ORDER BY (invoice_date BETWEEN terms.date_active AND terms.expiration AND qty_sold >= da_qty) IS TRUE DESC,
             terms.date_active DESC NULLS LAST, terms.row_no
)
