-- Real countries of the indicator with no office, richest first.
SELECT g.country_code, g.country_name, g.y2022 AS gdp
FROM gdp_indicator g JOIN country_meta m ON m.country_code = g.country_code
WHERE m.region IS NOT NULL
  AND g.country_code NOT IN (SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END
                             FROM office_extract WHERE pais_iso_3 IS NOT NULL)
ORDER BY gdp DESC NULLS LAST, country_code
