-- Per region and year: values, mean, min and max GDP of the clean countries' codes.
-- using: clean_model
, series AS (
    SELECT country_code, CAST(substr(year_column, 2) AS INTEGER) AS year, gdp
    FROM (UNPIVOT (SELECT * EXCLUDE (country_name, indicator_name, indicator_code) FROM gdp_indicator)
          ON COLUMNS('^y[0-9]+$') INTO NAME year_column VALUE gdp)
    WHERE gdp IS NOT NULL
)
SELECT r.region_name, s.year, count(*) AS n_countries, avg(s.gdp) AS avg_gdp, min(s.gdp) AS min_gdp, max(s.gdp) AS max_gdp
FROM countries c JOIN series s ON s.country_code = c.country_code JOIN regions r ON r.region_id = c.region_id
GROUP BY r.region_name, s.year
