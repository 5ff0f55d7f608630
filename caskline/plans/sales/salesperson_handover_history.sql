SELECT customer,
       row_number() OVER (PARTITION BY customer ORDER BY min(place))::INT AS spell_no,
       salesperson,
       min(invoice_date) AS first_date,
       max(invoice_date) AS last_date,
       count(*) AS line_count,
       coalesce(sum(extended_price), 0) AS revenue,
       max(place) = max(max(place)) OVER (PARTITION BY customer) AS is_current
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY customer ORDER BY invoice_date, row_no) AS place,
           row_number() OVER (PARTITION BY customer, salesperson ORDER BY invoice_date, row_no) AS own_place
    FROM typed_lines
    WHERE customer IS NOT NULL AND salesperson IS NOT NULL AND invoice_date IS NOT NULL
)
GROUP BY customer, salesperson, place - own_place
