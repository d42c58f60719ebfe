-- with: stored, stored_star, summary
SELECT * FROM summary AS labelled("Country Name", "Official Country Name", "Capital", "Region",
    "Area", "Population", "GINI", flag_url, "Currencies", "Languages")
