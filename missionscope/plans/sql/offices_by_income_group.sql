-- Country-summary rows per income group: countries, offices and mean GDP.
-- using: clean_model
SELECT m.income_group, count(*) AS n_countries, CAST(sum(d.n_offices) AS BIGINT) AS n_offices, avg(d.gdp) AS avg_gdp
FROM country_detail d LEFT JOIN country_meta m ON m.country_code = d.country_code
GROUP BY m.income_group
