SELECT part_code, vendor_code, total_onhand,
       coalesce(units, 0)::BIGINT AS units_52w,
       last_sale,
       CASE WHEN last_sale IS NULL THEN 'never_sold' WHEN last_sale < DATE '2024-08-08' THEN 'dead' ELSE 'overstock' END
           AS kind,
       total_onhand - greatest(units_52w, 0) AS excess_units,
       (excess_units * weighted_cost)::DECIMAL(38, 6) AS excess_value
FROM listed_products
LEFT JOIN (
    SELECT part_code,
           sum(qty_sold) FILTER (invoice_date >= DATE '2024-08-08') AS units,
           max(invoice_date) FILTER (qty_sold > 0) AS last_sale
    FROM typed_lines
    WHERE invoice_date <= DATE '2025-08-06'
    GROUP BY part_code
) USING (part_code)
WHERE excess_units > 0
