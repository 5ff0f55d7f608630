SELECT part_code,
       last(po_number ORDER BY row_no) FILTER (po_number IS NOT NULL) AS last_po,
       last(po_date ORDER BY row_no) FILTER (po_date IS NOT NULL) AS date_last_po,
       last(qty_ordered ORDER BY row_no) FILTER (qty_ordered IS NOT NULL) AS last_purchase_qty,
       last(dealer ORDER BY row_no) FILTER (dealer IS NOT NULL) AS dealer,
       last(shipper ORDER BY row_no) FILTER (shipper IS NOT NULL) AS shipper
FROM po_history_fill
WHERE part_code IS NOT NULL AND product_name IS NOT NULL
GROUP BY part_code
