WITH exported AS (
    SELECT invoice_number, file_name, line_no, customer, salesperson,
           read_date(invoice_date) AS day, read_money(extended_price) AS amount
    FROM consolidated_exports
    WHERE invoice_number IS NOT NULL
    QUALIFY file_name = max(file_name) OVER (PARTITION BY invoice_number)
),
merged AS (
    SELECT * FROM exported
    UNION ALL
    SELECT invoice_number, NULL, row_no, customer, salesperson, invoice_date, extended_price
    FROM typed_lines
    ANTI JOIN exported USING (invoice_number)
)
SELECT customer, coalesce(sum(amount), 0) AS extended_price, max(day) AS invoice_date,
       last(salesperson ORDER BY day NULLS FIRST, file_name NULLS FIRST, line_no) FILTER (salesperson IS NOT NULL)
           AS salesperson,
       coalesce(sum(amount) FILTER (day BETWEEN DATE '2025-01-01' AND DATE '2025-08-06'), 0) AS year_to_date,
       coalesce(sum(amount) FILTER (day BETWEEN DATE '2024-01-01' AND DATE '2024-08-06'), 0) AS last_year_to_date,
       coalesce(sum(amount) FILTER (year(day) = 2024), 0) AS last_year_total,
       round_even(coalesce(sum(amount) FILTER (day BETWEEN DATE '2025-08-01' AND DATE '2025-08-06'), 0), 2)
           ::DECIMAL(38, 6) AS current_month,
       round_even(coalesce(sum(amount) FILTER (day BETWEEN DATE '2024-08-01' AND DATE '2024-08-06'), 0), 2)
           ::DECIMAL(38, 6) AS month_previous_year,
       year_to_date - last_year_to_date AS difference_ytd,
       current_month - month_previous_year AS difference_month,
       count(*) AS line_count, count(file_name) AS exported_lines
FROM merged
WHERE customer IS NOT NULL
GROUP BY customer
