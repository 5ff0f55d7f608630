SELECT policy,
       count(row_no) AS line_count,
       count(row_no) - count(code) AS null_code_lines,
       count(DISTINCT code) AS products,
       coalesce(sum(qty_sold), 0)::BIGINT AS units,
       coalesce(sum(extended_price), 0)::DECIMAL(38, 6) AS revenue
FROM (VALUES ('purchasing'), ('forecast'), ('sales'), ('allowances')) AS policies (policy)
LEFT JOIN (
    SELECT 'purchasing' AS policy, part_code AS code, * FROM typed_lines WHERE has_part_code
    UNION ALL
    SELECT 'forecast', part_code, * FROM typed_lines WHERE part_code IS NOT NULL
    UNION ALL
    SELECT 'sales', CASE WHEN is_credit THEN 99999 WHEN has_part_code THEN part_code ELSE 9999 END, * FROM typed_lines
    UNION ALL
    SELECT 'allowances', coalesce(part_code, 0), * FROM typed_lines
) USING (policy)
GROUP BY policy
