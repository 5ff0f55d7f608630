SELECT part_code, total_onhand, up_qty, total_onhand - up_qty AS real_qty, real_qty < 0 AS oversold
FROM unposted_quantity
JOIN listed_products USING (part_code)
