-- Clean countries by the whole part of their mean sections per office, with GDP statistics.
-- using: clean_model
SELECT CAST(floor(avg_sections) AS INTEGER) AS sections_band, count(*) AS n_countries,
       avg(gdp) AS avg_gdp, min(gdp) AS min_gdp, max(gdp) AS max_gdp
FROM country_detail
GROUP BY 1
ORDER BY 1 NULLS LAST
