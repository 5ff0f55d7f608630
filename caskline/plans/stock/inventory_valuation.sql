SELECT row_no, part_code, product_name,
       read_money(weighted_cost) AS weighted_cost,
       (read_money(cost) * real_qty)::DECIMAL(38, 6) AS total_cost,
       read_money(price) AS price,
       vendor_code, vendor_name, case_pack,
       coalesce(location, 'N/A') AS location,
       coalesce(total_onhand, 0) AS total_onhand,
       up_qty, po_qty, real_qty,
       DATE '2025-08-06' AS valued_on,
       read_money(cost) AS cost
FROM reconciled_stock
