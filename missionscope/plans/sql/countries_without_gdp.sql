-- Host-country codes without a 2022 value, with the cause and office rows lost.
WITH codes AS (
    SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, count(*) AS n_offices
    FROM office_extract WHERE pais_iso_3 IS NOT NULL GROUP BY 1
)
SELECT c.country_code, CASE WHEN g.country_code IS NULL THEN 'no_indicator_row' ELSE 'null_value' END AS reason, c.n_offices
FROM codes c LEFT JOIN gdp_indicator g ON g.country_code = c.country_code
WHERE g.country_code IS NULL OR g.y2022 IS NULL
