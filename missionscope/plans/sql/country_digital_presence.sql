-- Per clean country: GDP, office rows, clean links of those rows, links per office.
-- using: clean_model
, per_code AS (
    SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, count(*) AS n_offices
    FROM office_extract WHERE pais_iso_3 IS NOT NULL GROUP BY 1
), links_per_code AS (
    SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, count(*) AS n_links
    FROM row_links WHERE pais_iso_3 IS NOT NULL GROUP BY 1
)
SELECT c.country_code, c.country_name, c.gdp, CAST(coalesce(p.n_offices, 0) AS BIGINT) AS n_offices,
       CAST(coalesce(l.n_links, 0) AS BIGINT) AS n_links,
       CASE WHEN coalesce(p.n_offices, 0) > 0 THEN coalesce(l.n_links, 0) / p.n_offices END AS links_per_office
FROM countries c LEFT JOIN per_code p ON p.country_code = c.country_code
LEFT JOIN links_per_code l ON l.country_code = c.country_code
ORDER BY gdp, country_name, country_code
