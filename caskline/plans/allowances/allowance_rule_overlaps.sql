SELECT one.row_no AS first_row_no, other.row_no AS second_row_no, part_code,
       greatest(one.date_active, other.date_active) AS overlap_start,
       least(one.expiration, other.expiration) AS overlap_end,
       CASE WHEN one.da_qty IS DISTINCT FROM other.da_qty THEN 'tiered'
            WHEN one.sell_price IS DISTINCT FROM other.sell_price
              OR one.da_amount IS DISTINCT FROM other.da_amount THEN 'conflict'
            ELSE 'repeat' END AS kind
FROM typed_rules AS one
JOIN typed_rules AS other USING (part_code)
WHERE one.row_no < other.row_no
  AND one.date_active <= one.expiration AND other.date_active <= other.expiration
  AND overlap_start <= overlap_end
