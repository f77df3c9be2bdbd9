WITH RECURSIVE reached AS (
    SELECT spelling AS name, row_count, spelling AS other, row_count AS other_count
    FROM spellings WHERE column_name = 'item_name'
    UNION
    SELECT name, row_count, name_b, count_b
    FROM reached JOIN spelling_neighbours ON column_name = 'item_name' AND name_a = other
)
SELECT name, row_count, first(other ORDER BY other_count DESC, other) AS canonical_name,
       count(*) AS cluster_names, sum(other_count)::BIGINT AS cluster_rows
FROM reached GROUP BY name, row_count
