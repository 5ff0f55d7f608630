SELECT vendor_code,
       CASE WHEN date_ordered IS NULL THEN 'unknown'
            WHEN DATE '2025-08-06' - date_ordered > 364 THEN 'stale'
            WHEN DATE '2025-08-06' - date_ordered > 112 THEN 'to_52_weeks'
            WHEN DATE '2025-08-06' - date_ordered > 28 THEN 'to_16_weeks'
            ELSE 'to_4_weeks' END AS age_band,
       count(*) AS po_lines,
       count(DISTINCT active_po) AS purchase_orders,
       sum(outstanding)::BIGINT AS units,
       sum(outstanding * cost)::DECIMAL(38, 6) AS committed_cost,
       min(date_ordered) AS oldest_order
FROM open_orders
JOIN listed_products USING (part_code)
WHERE outstanding > 0
GROUP BY ALL
