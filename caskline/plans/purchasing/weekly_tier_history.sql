WITH rates AS (
    SELECT part_code, as_of,
           round_even(coalesce(sum(qty_sold) FILTER (invoice_date > as_of - 28), 0) / 4 * 100, 0) / 100 AS four,
           round_even(coalesce(sum(qty_sold) FILTER (invoice_date > as_of - 56), 0) / 8 * 100, 0) / 100 AS eight,
           round_even(coalesce(sum(qty_sold), 0) / 12 * 100, 0) / 100 AS twelve
    FROM (SELECT DATE '2025-08-06' - 7 * back::INT AS as_of FROM range(52) AS reports (back))
    JOIN typed_lines ON invoice_date BETWEEN as_of - 83 AND as_of
    WHERE part_code IS NOT NULL
    GROUP BY part_code, as_of
),
tiers AS (
    SELECT part_code, as_of,
           round_even((four + eight + twelve) / 3 * 100, 0) / 100 + 0 AS rolling_average,
           CASE WHEN rolling_average < 0 THEN 0 WHEN rolling_average = 0 THEN 6 WHEN rolling_average < 1 THEN 5
                WHEN rolling_average <= 3 THEN 4 WHEN rolling_average < 6 THEN 3 WHEN rolling_average < 12 THEN 2
                ELSE 1 END AS tier
    FROM rates
)
SELECT this_week.*, last_week.tier AS previous_tier
FROM tiers AS this_week
LEFT JOIN tiers AS last_week ON last_week.part_code = this_week.part_code AND last_week.as_of = this_week.as_of - 7
