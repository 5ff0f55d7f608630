SELECT part_code,
       coalesce(sum(qty_on_order), 0)::BIGINT AS po_qty,
       count(active_po) AS po_lines,
       last(product_name ORDER BY row_no) FILTER (product_name IS NOT NULL) AS product_name
FROM open_orders
GROUP BY part_code
