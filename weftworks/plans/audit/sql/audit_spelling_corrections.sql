SELECT column_name, name_a AS spelling, name_b AS correction, edits, count_a AS spelling_count,
       count_b AS correction_count
FROM spelling_neighbours WHERE count_b > count_a
QUALIFY row_number() OVER (PARTITION BY column_name, name_a ORDER BY count_b DESC, edits, name_b) = 1
