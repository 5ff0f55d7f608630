SELECT *
FROM (
    SELECT * REPLACE (read_code(part_code) AS part_code, read_date(date_created) AS date_created) FROM stock_items
)
WHERE part_code IS NOT NULL AND product_name IS NOT NULL AND date_created IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY part_code)
