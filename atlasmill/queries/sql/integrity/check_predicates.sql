-- with: out_of_range
SELECT * EXCLUDE (bad_value) FROM out_of_range
