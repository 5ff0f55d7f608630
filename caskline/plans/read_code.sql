nullif(regexp_extract($text, '^ *([0-9]{1,18})(\.0+)? *$', 1), '')::BIGINT
