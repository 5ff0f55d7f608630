SELECT row_no, vendor_code, part_code, case_pack, coalesce(nullif(vintage, ''), 'na') AS vintage,
       sell_price, da_qty, da_amount, 'none' AS da_type, date_active, expiration, rule_rank
FROM listed_rules
