(CASE WHEN isfinite(VALUE) THEN VALUE END)
