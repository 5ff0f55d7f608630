SELECT customer,
       count(*) AS purchase_frequency,
       sum(extended_price)::DOUBLE / count(extended_price) AS average_order_value,
       coalesce(sum(extended_price), 0) AS total_spent,
       (DATE '2025-08-06' - max(invoice_date))::INT AS recency
FROM typed_lines
WHERE has_part_code AND customer IS NOT NULL AND invoice_date >= DATE '2025-01-01'
GROUP BY customer
