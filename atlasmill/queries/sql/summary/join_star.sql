-- with: flat_star
SELECT * FROM flat_star
