SELECT part_code,
       product_name,
       CASE WHEN coalesce(case_pack, '') = '' OR read_code(case_pack) = 0
            THEN CASE WHEN contains(category_name, 'Beer') OR contains(category_name, 'Cider') THEN 1 ELSE 12 END
            ELSE coalesce(read_code(case_pack), 0) END AS case_pack,
       coalesce(vendor_code, 0) AS vendor_code,
       vendor_name,
       category_name,
       sub_category_name,
       location,
       coalesce(total_onhand, 0) AS total_onhand,
       coalesce(read_money(cost), 0) AS cost,
       coalesce(read_money(weighted_cost), 0) AS weighted_cost,
       coalesce(read_money(price), 0) AS price,
       date_created,
       coalesce(read_date(date_last_sold), DATE '2001-01-01') AS date_last_sold
FROM product_records
WHERE discontinued IS NOT TRUE AND coalesce(category_name, '') NOT IN ('Keg Deposits', 'Depletion Allowance')
