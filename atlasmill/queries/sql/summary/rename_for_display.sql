SELECT * EXCLUDE (country_code) FROM countries AS labelled(country_code, "Country Name",
    "Official Country Name", "Capital", "Region", flag_url, "Area", "Population", "GINI")
