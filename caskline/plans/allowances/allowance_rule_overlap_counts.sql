SELECT row_no, part_code,
       count(*) FILTER (kind = 'tiered') AS tiered,
       count(*) FILTER (kind = 'conflict') AS conflicts,
       count(*) FILTER (kind = 'repeat') AS repeats
FROM typed_rules
LEFT JOIN (SELECT unnest([first_row_no, second_row_no]) AS row_no, kind FROM allowance_rule_overlaps) USING (row_no)
WHERE part_code IS NOT NULL AND date_active <= expiration
GROUP BY row_no, part_code
