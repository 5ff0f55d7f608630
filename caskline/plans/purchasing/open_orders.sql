SELECT *
FROM (SELECT * REPLACE (read_code(part_code) AS part_code, read_date(date_ordered) AS date_ordered) FROM open_pos)
WHERE part_code IS NOT NULL
