SELECT part_code, sum(outstanding)::BIGINT AS arriving FROM open_orders WHERE outstanding > 0 GROUP BY part_code
