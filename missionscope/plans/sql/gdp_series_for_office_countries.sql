-- Long-form indicator history of the clean countries' codes, null cells dropped.
-- using: clean_model
SELECT country_code, CAST(substr(year_column, 2) AS INTEGER) AS year, gdp
FROM (UNPIVOT (SELECT * EXCLUDE (country_name, indicator_name, indicator_code) FROM gdp_indicator
               WHERE country_code IN (SELECT country_code FROM countries))
      ON COLUMNS('^y[0-9]+$') INTO NAME year_column VALUE gdp)
WHERE gdp IS NOT NULL
