WITH purchases AS (
    SELECT customer, part_code, invoice_date, qty_sold, extended_price, total_onhand > 0 AS in_stock,
           invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-06' AS is_last_year,
           invoice_date >= DATE '2025-01-01' AS is_this_year
    FROM typed_lines
    JOIN listed_products USING (part_code)
    WHERE customer IS NOT NULL AND qty_sold > 0 AND invoice_date <= DATE '2025-08-06'
)
SELECT customer, part_code,
       (sum(qty_sold) FILTER (is_last_year))::BIGINT AS last_year_units,
       coalesce(sum(extended_price) FILTER (is_last_year), 0) AS last_year_revenue,
       max(invoice_date) AS last_order_date,
       customer IN (SELECT customer FROM purchases WHERE is_this_year) AS customer_active,
       in_stock
FROM purchases
GROUP BY customer, part_code, in_stock
HAVING bool_or(is_last_year) AND NOT bool_or(is_this_year)
