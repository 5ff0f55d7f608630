SELECT *,
       CASE WHEN series_weeks = 0 THEN 'no_sales' WHEN series_weeks = 1 THEN 'too_short'
            WHEN forecast_weeks = 0 THEN 'outside_year' ELSE 'forecast' END AS outcome
FROM (
    SELECT part_code, product_name IS NOT NULL AS listed, first_week, last_week,
           coalesce(weeks, 0)::INT AS series_weeks,
           len([place FOR place IN range(52)
                IF weeks > 1 AND DATE '2025-01-05' + 7 * place::INT BETWEEN first_week AND last_week + 364])::INT
               AS forecast_weeks
    FROM (
        SELECT part_code, min(ds) AS first_week, max(ds) AS last_week, count(*) AS weeks
        FROM weekly_part_demand
        GROUP BY part_code
    )
    FULL JOIN listed_products USING (part_code)
)
