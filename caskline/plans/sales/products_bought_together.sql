WITH items AS (
    SELECT DISTINCT invoice_number, part_code
    FROM typed_lines
    JOIN listed_products USING (part_code)
    WHERE invoice_number <> '' AND qty_sold > 0
),
popularity AS (SELECT part_code AS code, count(*) AS baskets FROM items GROUP BY part_code),
pairs AS (
    SELECT one.part_code, other.part_code AS companion_code, count(*) AS shared_invoices
    FROM items AS one
    JOIN items AS other USING (invoice_number)
    WHERE one.part_code <> other.part_code
    GROUP BY ALL
)
SELECT part_code,
       row_number() OVER (PARTITION BY part_code ORDER BY shared_invoices DESC, companion_code)::INT AS companion_rank,
       companion_code, shared_invoices,
       shared_invoices / own.baskets AS confidence,
       confidence / (companion.baskets / (SELECT count(DISTINCT invoice_number) FROM items)) AS lift
FROM pairs
JOIN popularity AS own ON own.code = part_code
JOIN popularity AS companion ON companion.code = companion_code
QUALIFY companion_rank <= 5
