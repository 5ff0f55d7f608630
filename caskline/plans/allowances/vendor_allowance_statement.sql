SELECT vendor_code, vendor_name,
       count(*) AS claim_lines,
       count(DISTINCT invoice_number) AS invoices,
       coalesce(sum(cases_sold), 0)::BIGINT AS cases_sold,
       coalesce(sum(da_total), 0) AS claimed_total,
       coalesce(sum(da_total) FILTER (active AND da_hit), 0) AS sound_total,
       coalesce(sum(da_total) FILTER (active AND NOT da_hit), 0) AS over_price_total,
       coalesce(sum(da_total) FILTER (NOT active), 0) AS out_of_date_total
FROM allowance_claim_report
GROUP BY vendor_code, vendor_name
