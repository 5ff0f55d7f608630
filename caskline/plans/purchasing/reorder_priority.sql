SELECT part_code,
       CASE WHEN weeks_remaining = 0 AND key_account > 0 THEN 100
            WHEN weeks_remaining < 0 THEN 0
            WHEN coalesce(average_movement_month, 0) = 0 THEN weeks_remaining_avg
            ELSE round_even((2.5e0 * average_orders_week
                             + 2.5e0 * coalesce(key_account, 0)
                             + 2.5e0 * coalesce(account_sprawl, 0)
                             + 2.5e0 * ((10 + weeks_remaining_avg) / 16)) / 10 * 15, 0)
       END::BIGINT AS priority_score
FROM weeks_of_supply
LEFT JOIN movement_rates USING (part_code)
LEFT JOIN order_size_profile USING (part_code)
LEFT JOIN key_account_chain_demand USING (part_code)
