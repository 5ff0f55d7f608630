WITH sums AS (
    SELECT part_code, invoice_date + (7 - isodow(invoice_date))::INT AS ds, sum(qty_sold) AS y
    FROM typed_lines
    WHERE part_code IS NOT NULL AND invoice_date >= DATE '2022-01-01'
    GROUP BY part_code, ds
)
SELECT part_code, ds, coalesce(y, 0)::BIGINT AS y
FROM (
    SELECT part_code, unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY))::DATE AS ds
    FROM sums
    GROUP BY part_code
)
LEFT JOIN sums USING (part_code, ds)
