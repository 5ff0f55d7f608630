SELECT vendor_code, date_trunc('month', invoice_date)::DATE AS month_start,
       count(*) AS line_count, sum(cases)::BIGINT AS cases_sold, sum(earned)::DECIMAL(38, 6) AS earned_total
FROM line_earnings
GROUP BY ALL
