WITH booked AS (
    SELECT invoice_number, count(*) AS line_count, coalesce(sum(extended_price), 0) AS revenue
    FROM typed_lines
    WHERE invoice_number IS NOT NULL
    GROUP BY invoice_number
),
exported AS (
    SELECT invoice_number, file_name, count(*) AS line_count, coalesce(sum(read_money(extended_price)), 0) AS revenue
    FROM consolidated_exports
    WHERE invoice_number IS NOT NULL
    GROUP BY invoice_number, file_name
    QUALIFY file_name = max(file_name) OVER (PARTITION BY invoice_number)
)
SELECT invoice_number,
       CASE WHEN file_name IS NULL THEN 'kept' WHEN booked.line_count IS NULL THEN 'inserted' ELSE 'replaced' END
           AS action,
       file_name AS source_file,
       coalesce(exported.line_count, booked.line_count) AS line_count,
       coalesce(exported.revenue, booked.revenue)::DECIMAL(38, 6) AS revenue
FROM booked
FULL JOIN exported USING (invoice_number)
