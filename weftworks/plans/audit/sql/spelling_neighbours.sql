-- Tries every pair, which suits small tables only. Two edits change at most eight bytes.
WITH close AS MATERIALIZED (
    SELECT column_name, a.spelling AS name_a, b.spelling AS name_b,
           a.row_count AS count_a, b.row_count AS count_b
    FROM spellings a JOIN spellings b USING (column_name)
    WHERE abs(length(a.spelling) - length(b.spelling)) <= 2
      AND levenshtein(a.spelling, b.spelling) BETWEEN 1 AND 8
)
SELECT *, {edit_distance:[name_a, name_b]} AS edits FROM close WHERE edits <= 2
