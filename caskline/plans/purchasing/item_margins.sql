SELECT part_code,
       CASE WHEN price <> 0 THEN 1 - round_even(cost::DOUBLE / price::DOUBLE * 100, 0) / 100
            WHEN cost > 0 THEN -100 WHEN cost < 0 THEN -999 ELSE 0 END AS margin,
       CASE WHEN price <> 0 THEN 1 - round_even(weighted_cost::DOUBLE / price::DOUBLE * 100, 0) / 100
            WHEN weighted_cost > 0 THEN -100 WHEN weighted_cost < 0 THEN -999 ELSE 0 END AS weighted_margin,
       round_even(total_onhand * weighted_cost::DOUBLE * 100, 0) / 100 + 0 AS total_onhand_cost
FROM listed_products
