-- 2022 GDP of each distinct fixed host-country code; misses give null.
SELECT c.country_code, g.y2022 AS gdp
FROM (SELECT DISTINCT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code
      FROM office_extract WHERE pais_iso_3 IS NOT NULL) c
LEFT JOIN gdp_indicator g ON g.country_code = c.country_code
