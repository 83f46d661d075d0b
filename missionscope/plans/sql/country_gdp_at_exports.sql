WITH counts AS (
    SELECT extract_date, CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, count(*) AS n_offices
    FROM office_snapshots WHERE pais_iso_3 IS NOT NULL GROUP BY ALL
), series AS (
    SELECT country_code, CAST(substr(year_name, 2) AS INTEGER) AS gdp_year, gdp
    FROM (UNPIVOT gdp_indicator ON COLUMNS('^y[0-9]{4}$') INTO NAME year_name VALUE gdp)
)
SELECT c.extract_date, c.country_code, c.n_offices, max(s.gdp_year) AS gdp_year, arg_max(s.gdp, s.gdp_year) AS gdp
FROM counts c
LEFT JOIN series s ON s.country_code = c.country_code AND make_date(s.gdp_year, 12, 31) <= c.extract_date
GROUP BY ALL
