SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS pair_count,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x)
            THEN {snap_to_zero:corr(a.x, b.x)} END AS correlation
FROM feature_values a JOIN feature_values b USING (sku, month)
GROUP BY a.variable, b.variable
