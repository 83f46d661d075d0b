-- Real countries with a GDP value split into five ascending GDP groups (ties by code),
-- with the office rows of the extract hosted by each group.
WITH valued AS (
  SELECT g.country_code, g.y2022 AS gdp
  FROM gdp_indicator g JOIN country_meta m ON m.country_code = g.country_code
  WHERE m.region IS NOT NULL AND g.y2022 IS NOT NULL
),
placed AS (
  SELECT country_code, gdp, ntile(5) OVER (ORDER BY gdp, country_code) AS gdp_quintile FROM valued
),
hosted AS (
  SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, count(*) AS n
  FROM office_extract WHERE pais_iso_3 IS NOT NULL GROUP BY 1
)
SELECT CAST(p.gdp_quintile AS INTEGER) AS gdp_quintile,
       count(*) AS n_countries,
       min(p.gdp) AS min_gdp,
       max(p.gdp) AS max_gdp,
       count(h.n) AS n_host_countries,
       CAST(coalesce(sum(h.n), 0) AS BIGINT) AS n_offices,
       count(h.n) / count(*) AS share_hosting
FROM placed p LEFT JOIN hosted h ON h.country_code = p.country_code
GROUP BY p.gdp_quintile
ORDER BY p.gdp_quintile
