SELECT * FROM countries_currencies ANTI JOIN countries USING (country_code)
WHERE country_code IS NOT NULL
