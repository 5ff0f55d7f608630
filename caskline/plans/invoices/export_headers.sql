SELECT file_name, [upper(field) FOR field IN fields] AS headers
FROM export_fields
WHERE line_no = 7
