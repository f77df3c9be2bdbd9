(CASE WHEN regexp_full_match({strip:VALUE}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       AND isfinite(try_cast({strip:VALUE} AS DOUBLE))
      THEN try_cast({strip:VALUE} AS DOUBLE) END)
