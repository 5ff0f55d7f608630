SELECT part_code,
       min(list_name) FILTER (list_name = 'A') AS assortment_a,
       min(list_name) FILTER (list_name = 'B') AS assortment_b
FROM (SELECT list_name, read_code(part_code) AS part_code FROM chain_assortments)
WHERE part_code IS NOT NULL AND list_name IN ('A', 'B')
GROUP BY part_code
