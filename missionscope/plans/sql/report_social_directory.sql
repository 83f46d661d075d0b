-- Each clean link with its platform, paired with every raw row of its office.
-- using: clean_model
SELECT o.pais_castellano AS country_name, l.office_id, l.platform, l.url
FROM social_links l JOIN office_extract o ON o.sede_id = l.office_id
ORDER BY country_name NULLS LAST, office_id NULLS LAST, platform NULLS LAST, url NULLS LAST
