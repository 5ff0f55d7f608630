-- Each line of an export as its list of fields. A field is quoted only if it starts with a quote.
SELECT file_name, line_no, body,
       [CASE WHEN starts_with(field, '"')
             THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
             ELSE field END
        FOR field IN regexp_extract_all(chr(9) || body, '\t((?:"(?:[^"]|"")*"?)?[^\t]*)', 1)] AS fields
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS body FROM invoice_exports)
