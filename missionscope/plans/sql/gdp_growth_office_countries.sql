-- 2022 value, 2021 value and growth for each clean country code.
-- using: clean_model
SELECT g.country_code, g.y2022 AS gdp, g.y2021 AS gdp_prev,
       CASE WHEN g.y2021 IS NULL OR g.y2021 = 0 THEN NULL ELSE g.y2022 / g.y2021 - 1 END AS growth
FROM gdp_indicator g WHERE g.country_code IN (SELECT country_code FROM countries)
