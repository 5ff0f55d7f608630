SELECT file_name, line_no,
       nullif(fields[list_position(headers, 'INVOICE#')], '') AS invoice_number,
       nullif(fields[list_position(headers, 'INVOICE DATE')], '') AS invoice_date,
       nullif(fields[list_position(headers, 'BILL-TO')], '') AS customer,
       nullif(fields[list_position(headers, 'SALESPERSON')], '') AS salesperson,
       nullif(fields[list_position(headers, 'PART#')], '') AS part_code,
       nullif(fields[list_position(headers, 'PRODUCT NAME')], '') AS product_name,
       nullif(fields[list_position(headers, 'VENDOR')], '') AS vendor_code,
       nullif(fields[list_position(headers, 'QTY SOLD')], '') AS qty_sold,
       nullif(fields[list_position(headers, 'BASE PRICE')], '') AS base_price,
       nullif(fields[list_position(headers, 'SOLD FOR')], '') AS sold_for,
       nullif(fields[list_position(headers, 'COST')], '') AS cost,
       nullif(fields[list_position(headers, 'EXTENDED PRICE')], '') AS extended_price,
       nullif(fields[list_position(headers, 'EXTENDED COST')], '') AS extended_cost,
       nullif(fields[list_position(headers, 'TOTAL GROSS PROFIT')], '') AS total_gross_profit,
       nullif(fields[list_position(headers, 'MARGIN%')], '') AS margin
FROM export_fields
JOIN export_headers USING (file_name)
WHERE line_no > 7 AND body <> ''
