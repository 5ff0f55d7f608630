WITH discounts AS (
    SELECT date_trunc('month', line.invoice_date)::DATE AS month_start, salesperson,
           qty_sold * base_price AS list_value,
           greatest(qty_sold * base_price - qty_sold * sold_for, 0) AS discount,
           least(greatest(coalesce(earned, 0), 0), discount) AS funded
    FROM typed_lines AS line
    JOIN listed_products USING (part_code)
    LEFT JOIN line_earnings USING (row_no)
    WHERE line.invoice_date IS NOT NULL AND qty_sold > 0 AND base_price IS NOT NULL AND sold_for IS NOT NULL
)
SELECT month_start, salesperson, count(*) AS line_count, count(*) FILTER (discount > 0) AS discounted_lines,
       sum(list_value) AS list_value, sum(discount) AS discount_total, sum(funded) AS funded_total,
       discount_total - funded_total AS unfunded_total
FROM discounts
GROUP BY month_start, salesperson
