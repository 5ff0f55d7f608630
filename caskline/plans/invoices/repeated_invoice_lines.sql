SELECT first_row_no, last_row_no, copies, invoice_number, part_code,
       qty_sold * (copies - 1) AS excess_units,
       (extended_price * (copies - 1))::DECIMAL(38, 6) AS excess_revenue
FROM (
    SELECT * EXCLUDE (row_no), min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS copies
    FROM clean_invoice_lines
    GROUP BY ALL
)
WHERE copies > 1
