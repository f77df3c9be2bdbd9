SELECT name_a, name_b, edits,
       100 * (1 - edits / greatest(length(name_a), length(name_b))) AS score, count_a, count_b
FROM spelling_neighbours WHERE column_name = 'item_name' AND name_a < name_b
