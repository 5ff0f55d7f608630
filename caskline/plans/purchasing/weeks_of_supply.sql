WITH demands AS (
    SELECT part_code, total_onhand,
           coalesce(most_common_qty_sold * average_orders_week, 0) AS weekly_demand,
           coalesce(most_qty_sold * average_orders_week, 0) AS peak_demand,
           coalesce(average_movement_month, 0) AS recent_demand,
           CASE sign(total_onhand) WHEN 1 THEN -999 WHEN -1 THEN -100 ELSE 0 END AS unbounded_cover
    FROM listed_products
    LEFT JOIN movement_rates USING (part_code)
    LEFT JOIN order_size_profile USING (part_code)
)
SELECT part_code, total_onhand, weekly_demand,
       CASE WHEN weekly_demand = 0 THEN unbounded_cover
            ELSE round_even(total_onhand / weekly_demand * 100, 0) / 100 + 0 END AS weeks_remaining,
       CASE WHEN peak_demand = 0 THEN unbounded_cover
            ELSE round_even(total_onhand / peak_demand * 100, 0) / 100 + 0 END AS weeks_remaining_min,
       CASE WHEN weekly_demand = 0 THEN CASE WHEN total_onhand < 0 THEN -999 ELSE 0 END
            WHEN recent_demand = 0 THEN unbounded_cover
            ELSE round_even(total_onhand / recent_demand * 100, 0) / 100 + 0 END AS weeks_remaining_avg,
       CASE sign(weeks_remaining - weeks_remaining_avg) WHEN -1 THEN '-' WHEN 1 THEN '+' END AS trend
FROM demands
