WITH sums AS (
    SELECT customer,
           sum(extended_price) AS lifetime,
           max(invoice_date) AS invoice_date,
           sum(extended_price) FILTER (invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-08-06') AS this_year,
           sum(extended_price) FILTER (invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-06') AS year_ago,
           sum(extended_price) FILTER (year(invoice_date) = 2024) AS last_year,
           sum(extended_price) FILTER (invoice_date BETWEEN DATE '2025-08-01' AND DATE '2025-08-06') AS this_month,
           sum(extended_price) FILTER (invoice_date BETWEEN DATE '2024-08-01' AND DATE '2024-08-06') AS month_year_ago
    FROM typed_lines
    GROUP BY customer
)
SELECT customer, coalesce(lifetime, 0) AS extended_price, invoice_date, salesperson,
       coalesce(this_year, 0) AS year_to_date,
       coalesce(year_ago, 0) AS last_year_to_date,
       coalesce(last_year, 0) AS last_year_total,
       round_even(coalesce(this_month, 0), 2)::DECIMAL(38, 6) AS current_month,
       round_even(coalesce(month_year_ago, 0), 2)::DECIMAL(38, 6) AS month_previous_year,
       year_to_date - last_year_to_date AS difference_ytd,
       current_month - month_previous_year AS difference_month
FROM sums
JOIN current_salesperson USING (customer)
