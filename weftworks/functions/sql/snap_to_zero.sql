(CASE WHEN abs(VALUE) <= 1e-9 THEN 0 ELSE VALUE END)
