WITH sums AS (
    SELECT invoice_date + (7 - isodow(invoice_date))::INT AS ds, sum(extended_price) AS y
    FROM typed_lines
    WHERE has_part_code
    GROUP BY ds
)
SELECT ds, coalesce(y, 0) AS y
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY))::DATE AS ds FROM sums)
LEFT JOIN sums USING (ds)
