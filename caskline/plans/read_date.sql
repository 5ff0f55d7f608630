CASE WHEN contains($text, '0000') THEN NULL
     WHEN regexp_full_match($text, ' *\d\d?/\d\d?/\d\d *') THEN try_strptime(trim($text), '%m/%d/%y')::DATE
     WHEN regexp_full_match($text, ' *\d\d?/\d\d?/\d{4} *') THEN try_strptime(trim($text), '%m/%d/%Y')::DATE
     WHEN regexp_full_match($text, ' *\d{4}-\d\d-\d\d *') THEN try_strptime(trim($text), '%Y-%m-%d')::DATE
END
