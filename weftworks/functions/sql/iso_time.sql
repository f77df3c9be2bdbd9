(CASE WHEN regexp_full_match({strip:VALUE}, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
      THEN try_strptime({strip:VALUE}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END)
