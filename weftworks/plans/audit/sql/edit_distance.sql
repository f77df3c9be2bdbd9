-- The distance between the two texts of a list. DuckDB counts bytes, so each character of the
-- pair is first replaced by a one-byte stand-in.
[levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN split((VALUE)[1], '')], ''),
             array_to_string([chr(list_position(alphabet, c)) FOR c IN split((VALUE)[2], '')], ''))
 FOR alphabet IN [list_distinct(split((VALUE)[1] || (VALUE)[2], ''))]][1]
