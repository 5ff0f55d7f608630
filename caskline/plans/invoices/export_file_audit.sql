WITH files AS (
    SELECT DISTINCT file_name, MAP {
        'INVOICE#': 'invoice_number', 'INVOICE DATE': 'invoice_date', 'BILL-TO': 'customer',
        'SALESPERSON': 'salesperson', 'PART#': 'part_code', 'PRODUCT NAME': 'product_name',
        'VENDOR': 'vendor_code', 'QTY SOLD': 'qty_sold', 'BASE PRICE': 'base_price', 'SOLD FOR': 'sold_for',
        'COST': 'cost', 'EXTENDED PRICE': 'extended_price', 'EXTENDED COST': 'extended_cost',
        'TOTAL GROSS PROFIT': 'total_gross_profit', 'MARGIN%': 'margin'
    } AS known
    FROM invoice_exports
),
contents AS (
    SELECT file_name,
           count(*) AS data_rows,
           count(*) FILTER (len(fields) < len(headers)) AS short_rows,
           count(*) FILTER (len(fields) > len(headers)) AS long_rows,
           min(read_date(invoice_date)) AS first_date,
           max(read_date(invoice_date)) AS last_date,
           sum(read_money(extended_price)) AS revenue
    FROM consolidated_exports
    JOIN export_fields USING (file_name, line_no)
    JOIN export_headers USING (file_name)
    GROUP BY file_name
)
SELECT file_name,
       headers IS NOT NULL AS has_header,
       coalesce(data_rows, 0) AS data_rows,
       coalesce(short_rows, 0) AS short_rows,
       coalesce(long_rows, 0) AS long_rows,
       coalesce(array_to_string(list_sort(
           [known[title] FOR title IN map_keys(known) IF list_contains(headers, title) IS NOT TRUE]
       ), ','), '') AS missing_columns,
       coalesce(len([title FOR title IN headers IF title <> '' AND NOT map_contains(known, title)]), 0)::INT
           AS unknown_headers,
       first_date,
       last_date,
       coalesce(revenue, 0)::DECIMAL(38, 6) AS revenue
FROM files
LEFT JOIN export_headers USING (file_name)
LEFT JOIN contents USING (file_name)
