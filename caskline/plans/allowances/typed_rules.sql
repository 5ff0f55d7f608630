SELECT row_no, vendor_code, read_code(part_code) AS part_code, vintage,
       read_money(sell_price) AS sell_price, da_qty, read_money(da_amount) AS da_amount,
       read_date(date_active) AS date_active, read_date(expiration) AS expiration
FROM allowance_rules
