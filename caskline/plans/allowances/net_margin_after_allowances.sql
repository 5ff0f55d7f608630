SELECT part_code,
       sum(extended_price) AS revenue,
       revenue - sum(extended_cost) AS gross_profit,
       coalesce(sum(earned), 0)::DECIMAL(38, 6) AS allowances,
       gross_profit + allowances AS net_profit,
       net_profit::DOUBLE / nullif(revenue, 0)::DOUBLE + 0 AS net_margin
FROM typed_lines AS line
JOIN listed_products USING (part_code)
LEFT JOIN line_earnings USING (row_no)
WHERE line.invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-08-06'
  AND extended_price IS NOT NULL AND extended_cost IS NOT NULL
GROUP BY part_code
