{plain_number:replace(regexp_replace(VALUE, '[\t-\r\x85\pZ]', '', 'g'), ',', '.')}
