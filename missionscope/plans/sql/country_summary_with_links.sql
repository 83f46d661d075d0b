-- Country summary plus clean links of the country's offices and their platform count.
-- using: clean_model
, per_country AS (
    SELECT p.country_code, count(*) AS n_links, count(DISTINCT l.platform) AS n_platforms
    FROM social_links l
    JOIN (SELECT DISTINCT office_id, country_code FROM offices WHERE country_code IS NOT NULL) p ON p.office_id = l.office_id
    GROUP BY p.country_code
)
SELECT d.country_code, d.country_name, d.n_offices, round(d.avg_sections, 1) AS avg_sections, d.gdp,
       CAST(coalesce(p.n_links, 0) AS BIGINT) AS n_links, CAST(coalesce(p.n_platforms, 0) AS BIGINT) AS n_platforms
FROM country_detail d LEFT JOIN per_country p ON p.country_code = d.country_code
