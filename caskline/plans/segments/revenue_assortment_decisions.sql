SELECT *,
       round_even((1 + 9 * percentile_rank) * 100, 0) / 100 AS normalized_score,
       CASE WHEN normalized_score >= 4 THEN 'Keep' WHEN normalized_score >= 1 THEN 'Reduce' ELSE 'Discontinue' END
           AS decision
FROM (
    SELECT *,
           (rank() OVER by_revenue + count(*) OVER by_revenue) / 2 / count(*) OVER () AS percentile_rank
    FROM (
        SELECT part_code, coalesce(sum(extended_price), 0) AS total_revenue
        FROM typed_lines
        WHERE part_code IS NOT NULL AND customer IS NOT NULL AND invoice_date >= DATE '2025-01-01'
        GROUP BY part_code
    )
    WINDOW by_revenue AS (ORDER BY total_revenue)
)
