SELECT coalesce(tier, 6) AS tier, listed.vendor_code, vendor_name, priority_score,
       part_code, listed.product_name, listed.case_pack, category_name, sub_category_name,
       location, listed.total_onhand, cost, weighted_cost, total_onhand_cost, price, margin, weighted_margin,
       date_last_sold,
       coalesce(status, trend) AS status,
       coalesce(start_date, DATE '2025-08-06') AS start_date,
       coalesce(end_date, DATE '2025-08-06') AS end_date,
       date_created, vs_notes, active_po, date_ordered,
       coalesce(qty_on_order, 0) AS qty_on_order,
       coalesce(case_count, 0) AS case_count,
       coalesce(purchase_qty, 0) AS purchase_qty,
       coalesce(po_cost, 0) AS po_cost,
       cover.weeks_remaining, weeks_remaining_avg, weeks_remaining_min,
       coalesce(COLUMNS('^average_movement_'), 0),
       coalesce(rolling_average, 0) AS rolling_average,
       coalesce(sum_qty_sold, 0) AS qty_sold,
       coalesce(average_orders_week, 0) AS average_orders_week,
       coalesce(account_sprawl, 0) AS account_sprawl,
       coalesce(most_common_qty_sold, 0) AS most_common_qty_sold,
       coalesce(most_qty_sold, 0) AS most_qty_sold,
       max_qty_account,
       coalesce(min_qty_sold, 0) AS min_qty_sold,
       coalesce(sum_qty_sold, 0) AS sum_qty_sold,
       coalesce(key_account, 0) AS key_account,
       coalesce(chain_line_count, 0) AS chain_line_count,
       chain_last_order_date, assortment_a, assortment_b,
       date_last_po, last_po, coalesce(last_purchase_qty, 0) AS last_purchase_qty, dealer, shipper,
       '' AS order_entry
FROM listed_products AS listed
JOIN item_margins USING (part_code)
JOIN weeks_of_supply AS cover USING (part_code)
JOIN reorder_priority USING (part_code)
JOIN vendor_status_register USING (part_code)
LEFT JOIN movement_rates USING (part_code)
LEFT JOIN order_size_profile USING (part_code)
LEFT JOIN key_account_chain_demand USING (part_code)
LEFT JOIN reorder_quantities USING (part_code)
LEFT JOIN open_po_status USING (part_code)
LEFT JOIN last_purchase_order USING (part_code)
LEFT JOIN assortment_flags USING (part_code)
