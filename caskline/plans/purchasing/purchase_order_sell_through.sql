WITH purchases AS (
    SELECT part_code, po_date,
           lead(po_date) OVER (PARTITION BY part_code ORDER BY po_date) AS next_po_date,
           coalesce(sum(qty_ordered), 0)::BIGINT AS qty_ordered
    FROM po_history_fill
    WHERE part_code IS NOT NULL AND po_date IS NOT NULL
    GROUP BY part_code, po_date
)
SELECT *, CASE WHEN qty_ordered > 0 THEN units_sold / qty_ordered END AS sell_through
FROM (
    SELECT purchases.*, coalesce(sum(qty_sold), 0)::BIGINT AS units_sold
    FROM purchases
    LEFT JOIN typed_lines AS line
           ON line.part_code = purchases.part_code
          AND invoice_date >= po_date AND invoice_date < coalesce(next_po_date, DATE 'infinity')
    GROUP BY ALL
)
