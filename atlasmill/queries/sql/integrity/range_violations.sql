-- with: out_of_range
SELECT rule_name, country_code, country_name, bad_value FROM out_of_range
