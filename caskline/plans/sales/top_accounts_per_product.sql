SELECT part_code,
       row_number() OVER (PARTITION BY part_code ORDER BY revenue DESC, customer)::INT AS account_rank,
       customer, units, revenue,
       revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY part_code))::DOUBLE AS revenue_share
FROM (
    SELECT part_code, customer, coalesce(sum(qty_sold), 0)::BIGINT AS units, sum(extended_price) AS revenue
    FROM typed_lines
    WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-08-06'
      AND part_code IS NOT NULL AND customer IS NOT NULL
    GROUP BY part_code, customer
)
WHERE revenue > 0
QUALIFY account_rank <= 5
