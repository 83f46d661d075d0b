-- Span, years with a value and missing years inside the span of each clean country's GDP history.
-- using: clean_model
SELECT country_code, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
       CAST(max(year) - min(year) + 1 - count(*) AS BIGINT) AS n_gaps
FROM (SELECT country_code, CAST(substr(year_column, 2) AS INTEGER) AS year, gdp
      FROM (UNPIVOT (SELECT * EXCLUDE (country_name, indicator_name, indicator_code) FROM gdp_indicator
                     WHERE country_code IN (SELECT country_code FROM countries))
            ON COLUMNS('^y[0-9]+$') INTO NAME year_column VALUE gdp)
      WHERE gdp IS NOT NULL) AS series
GROUP BY country_code
ORDER BY country_code
