SELECT *,
       CASE WHEN last_year_to_date > 0 THEN difference_ytd::DOUBLE / last_year_to_date::DOUBLE END AS growth,
       rank() OVER (ORDER BY year_to_date DESC)::INT AS sales_rank
FROM (
    SELECT salesperson,
           count(*) AS accounts,
           count(*) FILTER (year_to_date > 0 AND NOT last_year_to_date > 0) AS won_accounts,
           count(*) FILTER (last_year_to_date > 0 AND NOT year_to_date > 0) AS lost_accounts,
           sum(year_to_date) AS year_to_date,
           sum(last_year_to_date) AS last_year_to_date,
           sum(difference_ytd) AS difference_ytd,
           sum(difference_month) AS difference_month
    FROM customer_sales_report
    GROUP BY salesperson
)
