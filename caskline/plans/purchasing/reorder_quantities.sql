SELECT *, ceil(needed_units / case_pack)::BIGINT * case_pack AS purchase_qty
FROM (
    SELECT part_code, vendor_code, product_name, case_pack, total_onhand, weeks_remaining,
           round_even(weekly_demand * (16 - weeks_remaining), 0)::BIGINT AS needed_units
    FROM listed_products
    JOIN weeks_of_supply USING (part_code, total_onhand)
    WHERE weeks_remaining BETWEEN 0 AND 16 AND case_pack > 0
)
WHERE needed_units > 0
