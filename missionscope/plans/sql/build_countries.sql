-- Country dimension: distinct (fixed code, name, region) triples with 2022 GDP and region id.
WITH regions AS (
    SELECT CAST(row_number() OVER (ORDER BY region_name ASC NULLS LAST) AS BIGINT) AS region_id, region_name
    FROM (SELECT DISTINCT region_geografica AS region_name FROM office_extract) AS labels
), triples AS (
    SELECT DISTINCT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code,
           pais_castellano AS country_name, region_geografica AS region_name
    FROM office_extract
)
SELECT t.country_code, t.country_name, r.region_id, g.y2022 AS gdp
FROM triples t
JOIN gdp_indicator g ON g.country_code = t.country_code
JOIN regions r ON r.region_name = t.region_name
WHERE t.country_name IS NOT NULL AND g.y2022 IS NOT NULL
