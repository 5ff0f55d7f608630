SELECT part_code, on_list_a, on_list_b, chain_line_count,
       CASE WHEN listed.part_code IS NULL THEN 'not_listed'
            WHEN total_onhand <= 0 THEN 'out_of_stock'
            WHEN on_list_a AND chain_line_count = 0 THEN 'not_ordered'
            WHEN chain_line_count > 0 AND NOT on_list_a THEN 'off_list'
            ELSE 'ok' END AS finding
FROM (
    SELECT part_code,
           assortment_a IS NOT NULL AS on_list_a,
           assortment_b IS NOT NULL AS on_list_b,
           coalesce(chain_line_count, 0) AS chain_line_count
    FROM assortment_flags
    FULL JOIN key_account_chain_demand USING (part_code)
)
LEFT JOIN listed_products AS listed USING (part_code)
WHERE on_list_a OR on_list_b OR chain_line_count > 0
