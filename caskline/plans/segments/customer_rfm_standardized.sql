SELECT customer,
       coalesce((purchase_frequency - avg(purchase_frequency) OVER ())
                / nullif(stddev_pop(purchase_frequency) OVER (), 0), 0) AS z_frequency,
       coalesce((average_order_value - avg(average_order_value) OVER ())
                / nullif(stddev_pop(average_order_value) OVER (), 0), 0) AS z_order_value,
       coalesce((total_spent - avg(total_spent) OVER ()) / nullif(stddev_pop(total_spent) OVER (), 0), 0)
           AS z_total_spent,
       coalesce((recency - avg(recency) OVER ()) / nullif(stddev_pop(recency) OVER (), 0), 0) AS z_recency
FROM customer_rfm
