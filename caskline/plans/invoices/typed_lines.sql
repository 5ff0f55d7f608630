SELECT * REPLACE (
           read_date(invoice_date) AS invoice_date,
           read_code(part_code) AS part_code,
           read_money(base_price) AS base_price,
           read_money(sold_for) AS sold_for,
           read_money(cost) AS cost,
           read_money(extended_price) AS extended_price,
           read_money(extended_cost) AS extended_cost,
           read_money(total_gross_profit) AS total_gross_profit
       ),
       coalesce(raw.part_code <> '', false) AS has_part_code,
       coalesce(raw.part_code = 'DA', false) AS is_credit
FROM invoice_lines AS raw
