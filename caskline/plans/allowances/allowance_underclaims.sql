SELECT part_code, eligible_cases,
       coalesce(claimed, 0)::BIGINT AS claimed_cases,
       eligible_cases - claimed_cases AS missed_cases,
       (missed_cases * da_amount)::DECIMAL(38, 6) AS missed_total
FROM (
    SELECT part_code, da_amount, sum(floor(qty_sold / case_pack))::BIGINT AS eligible_cases
    FROM qualifying_lines
    JOIN listed_rules USING (part_code)
    WHERE rule_rank = 1 AND case_pack > 0
    GROUP BY part_code, da_amount
)
LEFT JOIN (
    SELECT part_code, sum(cases_sold) AS claimed FROM allowance_claim_report GROUP BY part_code
) USING (part_code)
WHERE missed_cases > 0
