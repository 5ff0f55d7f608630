WITH trials AS (
    SELECT as_of, part_code, case_pack
    FROM listed_products, (VALUES (DATE '2024-09-04'), (DATE '2024-12-25'), (DATE '2025-04-16')) AS cutoffs (as_of)
    WHERE case_pack > 0 AND date_created <= as_of
),
aged AS (SELECT *, as_of - invoice_date AS age FROM trials JOIN typed_lines USING (part_code)),
usual_sizes AS (
    SELECT as_of, part_code, greatest(qty_sold, 0) AS usual_size
    FROM aged
    WHERE age BETWEEN 0 AND 111 AND qty_sold IS NOT NULL AND NOT contains(coalesce(salesperson, ''), 'Bill Back')
    GROUP BY as_of, part_code, qty_sold
    QUALIFY 1 = row_number() OVER (PARTITION BY as_of, part_code ORDER BY count(*) DESC, qty_sold)
),
order_rates AS (
    SELECT as_of, part_code, round_even(count(invoice_number) / 8 * 100, 0) / 100 AS order_rate
    FROM aged
    WHERE age BETWEEN 0 AND 55
    GROUP BY as_of, part_code
),
targets AS (
    SELECT as_of, part_code, coalesce(usual_size * order_rate, 0) AS weekly_demand,
           (ceil(round_even(16 * weekly_demand, 0) / case_pack) * case_pack)::BIGINT AS target_units
    FROM trials
    LEFT JOIN usual_sizes USING (as_of, part_code)
    LEFT JOIN order_rates USING (as_of, part_code)
),
later AS (
    SELECT as_of, part_code, invoice_date, qty_sold,
           sum(qty_sold) OVER (PARTITION BY as_of, part_code ORDER BY invoice_date) AS so_far
    FROM aged
    WHERE age BETWEEN -112 AND -1
)
SELECT as_of, part_code, weekly_demand, target_units,
       coalesce(sum(qty_sold), 0)::BIGINT AS actual_units,
       min(invoice_date) FILTER (so_far > target_units) AS stockout_date,
       target_units - actual_units AS units_left
FROM targets
LEFT JOIN later USING (as_of, part_code)
GROUP BY as_of, part_code, weekly_demand, target_units
