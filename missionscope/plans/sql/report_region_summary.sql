-- Per region: countries in the country summary and their unweighted mean GDP (2 places).
-- using: clean_model
SELECT r.region_name, CAST(count(*) AS BIGINT) AS n_countries, round(avg(d.gdp), 2) AS avg_gdp
FROM country_detail d JOIN regions r ON r.region_id = d.region_id
GROUP BY r.region_name
ORDER BY avg_gdp DESC NULLS LAST, region_name
