WITH sums AS (
    SELECT part_code,
           coalesce(sum(qty_sold) FILTER (age < 28), 0) / 4 AS average_movement_month,
           coalesce(sum(qty_sold) FILTER (age < 56), 0) / 8 AS average_movement_two_month,
           coalesce(sum(qty_sold) FILTER (age < 84), 0) / 12 AS average_movement_three_month,
           coalesce(sum(qty_sold) FILTER (age < 168), 0) / 24 AS average_movement_six_month,
           coalesce(sum(qty_sold) FILTER (age < 364), 0) / 52 AS average_movement_one_year,
           coalesce(sum(qty_sold) FILTER (invoice_date <= DATE '2024-09-03'), 0) / 4 AS average_movement_month_ly,
           count(invoice_number) FILTER (age < 56) / 8 AS average_orders_week
    FROM (SELECT *, DATE '2025-08-06' - invoice_date AS age FROM typed_lines)
    WHERE part_code IS NOT NULL AND age BETWEEN 0 AND 364
    GROUP BY part_code
),
rates AS (SELECT part_code, round_even(COLUMNS('average_.*') * 100, 0) / 100 + 0 FROM sums)
SELECT *,
       round_even((average_movement_month + average_movement_two_month + average_movement_three_month) / 3 * 100, 0)
           / 100 + 0 AS rolling_average,
       CASE WHEN rolling_average < 0 THEN 0 WHEN rolling_average = 0 THEN 6 WHEN rolling_average < 1 THEN 5
            WHEN rolling_average <= 3 THEN 4 WHEN rolling_average < 6 THEN 3 WHEN rolling_average < 12 THEN 2
            ELSE 1 END AS tier
FROM rates
