try_cast(nullif(regexp_extract(regexp_replace($text, '[$,]', '', 'g'),
                               '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1), '') AS DECIMAL(18, 6))
