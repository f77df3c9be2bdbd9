(CASE WHEN regexp_full_match({strip:VALUE}, '\d\d?[./]\d\d?[./]\d{4}( \d\d?:\d\d(:\d\d)?)?')
      THEN try_strptime({strip:VALUE}, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
                                        '%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) END)
