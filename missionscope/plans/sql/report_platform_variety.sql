-- Distinct platforms per raw country name over the social directory; the null name scores 0.
-- using: clean_model
SELECT country_name, CAST(count(DISTINCT CASE WHEN country_name IS NOT NULL THEN platform END) AS BIGINT) AS n_platforms
FROM (SELECT o.pais_castellano AS country_name, l.platform
      FROM social_links l JOIN office_extract o ON o.sede_id = l.office_id) d
GROUP BY country_name
ORDER BY country_name NULLS LAST
