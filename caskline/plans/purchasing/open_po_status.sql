SELECT part_code, active_po, date_ordered, units AS qty_on_order,
       CASE WHEN case_pack <> 0 THEN units / case_pack WHEN units > 0 THEN -999 WHEN units < 0 THEN -100 ELSE 0 END
           AS case_count,
       (units * cost)::DECIMAL(38, 6) AS po_cost
FROM (SELECT *, coalesce(qty_on_order, 0) AS units FROM open_orders)
JOIN listed_products USING (part_code)
QUALIFY row_no = min(row_no) OVER (PARTITION BY part_code)
