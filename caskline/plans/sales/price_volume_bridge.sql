WITH totals AS (
    SELECT customer, CASE WHEN qty_sold > 0 AND extended_price IS NOT NULL THEN part_code END AS product,
           sum(qty_sold) FILTER (year(invoice_date) = 2024) AS old_units,
           sum(qty_sold) FILTER (year(invoice_date) = 2025) AS new_units,
           coalesce(sum(extended_price) FILTER (year(invoice_date) = 2024), 0) AS old_revenue,
           coalesce(sum(extended_price) FILTER (year(invoice_date) = 2025), 0) - old_revenue AS change
    FROM typed_lines
    WHERE customer IS NOT NULL
      AND (invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-08-06'
           OR invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-08-06')
    GROUP BY customer, product
),
-- Whole millionths keep the division exact.
volumes AS (
    SELECT *, (new_units - old_units) * (old_revenue * 1000000)::HUGEINT AS moved,
           CASE WHEN product IS NOT NULL
                THEN (sign(moved) * ((2 * abs(moved) + old_units) // (2 * old_units)))::DECIMAL(30, 0) * 0.000001
           END AS volume
    FROM totals
)
SELECT customer, sum(change) AS difference_ytd,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(change - volume), 0) AS price_effect,
       coalesce(sum(change) FILTER (product IS NOT NULL AND old_units IS NULL), 0) AS gained_effect,
       coalesce(sum(change) FILTER (product IS NOT NULL AND new_units IS NULL), 0) AS lost_effect,
       coalesce(sum(change) FILTER (product IS NULL), 0) AS other_effect
FROM volumes
GROUP BY customer
