-- Per country with GDP: offices, mean sections per office (1 place, ties away from zero), GDP.
-- using: clean_model
SELECT country_code, country_name, n_offices, round(avg_sections, 1) AS avg_sections, gdp
FROM country_detail
ORDER BY n_offices DESC, country_name ASC NULLS LAST, country_code
