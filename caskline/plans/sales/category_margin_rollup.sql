SELECT month_start,
       CASE grouping(category_name, sub_category_name) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category'
            ELSE 'month' END
           AS grain,
       category_name, sub_category_name,
       coalesce(sum(qty_sold), 0)::BIGINT AS units,
       sum(extended_price) AS revenue,
       sum(extended_price) - sum(extended_cost) AS gross_profit,
       gross_profit::DOUBLE / nullif(revenue, 0)::DOUBLE + 0 AS margin
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM typed_lines)
LEFT JOIN product_records USING (part_code)
WHERE has_part_code AND invoice_date IS NOT NULL AND extended_price IS NOT NULL AND extended_cost IS NOT NULL
GROUP BY month_start, ROLLUP (category_name, sub_category_name)
