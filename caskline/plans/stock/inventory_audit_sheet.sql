SELECT row_number() OVER (ORDER BY item.location NULLS LAST, item.total_onhand NULLS LAST, row_no) AS sheet_line,
       part_code, product_name, vendor_code, vendor_name, case_pack,
       coalesce(item.location, 'N/A') AS location,
       coalesce(item.total_onhand, 0) AS total_onhand,
       up_qty, 0::BIGINT AS s_qty, po_qty, real_qty, 0::BIGINT AS count_entry
FROM reconciled_stock AS item
