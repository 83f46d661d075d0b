-- 2022 indicator values of real countries (metadata with a region), with income group.
SELECT g.country_code, g.country_name, m.income_group, g.y2022 AS gdp
FROM gdp_indicator g JOIN country_meta m ON m.country_code = g.country_code
WHERE m.region IS NOT NULL
