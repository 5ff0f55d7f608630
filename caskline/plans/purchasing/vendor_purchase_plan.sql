SELECT part_code, vendor_code,
       row_number() OVER (PARTITION BY vendor_code ORDER BY priority_score DESC, part_code)::INT AS order_line,
       priority_score, needed_units, on_order, order_qty, order_cases, line_cost,
       sum(line_cost) OVER (PARTITION BY vendor_code) AS vendor_total
FROM (
    SELECT part_code, vendor_code, priority_score, needed_units,
           coalesce(arriving, 0) AS on_order,
           ceil((needed_units - on_order) / case_pack)::BIGINT AS order_cases,
           order_cases * case_pack AS order_qty,
           (order_qty * cost)::DECIMAL(38, 6) AS line_cost
    FROM reorder_quantities
    JOIN listed_products USING (part_code, vendor_code, case_pack)
    JOIN reorder_priority USING (part_code)
    LEFT JOIN units_on_the_way USING (part_code)
)
WHERE order_qty > 0
