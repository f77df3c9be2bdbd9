regexp_replace(VALUE, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
