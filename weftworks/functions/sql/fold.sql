nullif(trim(regexp_replace(lower(VALUE), '[\t-\r\x85\pZ]+', ' ', 'g'), ' '), '')
