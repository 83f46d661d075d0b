-- GDP and office-row count of each clean country.
-- using: clean_model
SELECT c.country_code, c.country_name, c.gdp,
       CAST((SELECT count(*) FROM offices f WHERE f.country_code = c.country_code) AS BIGINT) AS n_offices
FROM countries c
ORDER BY gdp, country_name, country_code
