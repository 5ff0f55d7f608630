SELECT terms.*, case_pack, row_number() OVER (PARTITION BY part_code ORDER BY row_no)::INT AS rule_rank
FROM typed_rules AS terms
JOIN listed_products USING (part_code)
