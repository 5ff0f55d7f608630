SELECT part_code,
       greatest(coalesce(first(qty_sold ORDER BY times DESC, qty_sold) FILTER (qty_sold IS NOT NULL), 0), 0)
           AS most_common_qty_sold,
       coalesce(min(qty_sold), 0) AS min_qty_sold,
       coalesce(sum(qty_sold), 0)::BIGINT AS sum_qty_sold,
       count(customer) AS account_sprawl,
       coalesce(max(qty_sold) FILTER (customer IS NOT NULL), 0) AS most_qty_sold,
       first(customer ORDER BY qty_sold DESC, customer) FILTER (customer IS NOT NULL AND qty_sold IS NOT NULL)
           AS max_qty_account
FROM (
    SELECT part_code, customer, qty_sold, count(*) OVER (PARTITION BY part_code, qty_sold) AS times
    FROM typed_lines
    WHERE invoice_date BETWEEN DATE '2025-04-17' AND DATE '2025-08-06'
      AND contains(salesperson, 'Bill Back') IS NOT TRUE
      AND part_code IS NOT NULL
)
GROUP BY part_code
