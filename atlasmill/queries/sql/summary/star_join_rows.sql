-- with: flat_star
SELECT * EXCLUDE (official_country_name, capital, flag_url, area, population, gini) FROM flat_star
