WITH notes AS (
    SELECT DISTINCT ON (part_code) *
    FROM (SELECT * REPLACE (read_code(part_code) AS part_code) FROM vendor_status)
    ORDER BY part_code, row_no
),
specials AS (
    SELECT DISTINCT ON (part_code) *
    FROM (SELECT * REPLACE (read_code(part_code) AS part_code) FROM monthly_specials)
    ORDER BY part_code, row_no
)
SELECT part_code,
       coalesce(notes.product_name, listed.product_name) AS product_name,
       coalesce(notes.status, specials.status) AS status,
       read_date(start_date) AS start_date,
       read_date(end_date) AS end_date,
       vs_notes
FROM notes
FULL JOIN specials USING (part_code)
FULL JOIN listed_products AS listed USING (part_code)
WHERE part_code IS NOT NULL AND coalesce(notes.product_name, listed.product_name) IS NOT NULL
