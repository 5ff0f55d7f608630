SELECT * REPLACE (read_date(po_date) AS po_date, read_code(part_code) AS part_code)
FROM (
    SELECT row_no,
           last_value(nullif(po_number, '') IGNORE NULLS) OVER so_far AS po_number,
           last_value(nullif(po_date, '') IGNORE NULLS) OVER so_far AS po_date,
           last_value(nullif(shipper, '') IGNORE NULLS) OVER so_far AS shipper,
           last_value(nullif(dealer, '') IGNORE NULLS) OVER so_far AS dealer,
           part_code, product_name, qty_ordered
    FROM po_history
    WINDOW so_far AS (ORDER BY row_no ROWS UNBOUNDED PRECEDING)
)
