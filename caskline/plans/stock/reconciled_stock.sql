SELECT item.*,
       coalesce(up_qty, 0) AS up_qty,
       coalesce(po_qty, 0) AS po_qty,
       coalesce(total_onhand, 0) - coalesce(up_qty, 0) AS real_qty
FROM (SELECT * REPLACE (read_code(part_code) AS part_code) FROM stock_items) AS item
LEFT JOIN unposted_quantity USING (part_code)
LEFT JOIN open_po_totals USING (part_code)
WHERE discontinued = false AND item.product_name IS NOT NULL
