-- Headline counts from raw rows to clean tables.
-- using: clean_model
SELECT 'offices' AS measure, (SELECT count(*) FROM offices) AS value
UNION ALL SELECT 'countries', (SELECT count(*) FROM countries)
UNION ALL SELECT 'offices_in_countries', (SELECT count(*) FROM offices WHERE country_code IN (SELECT country_code FROM countries))
UNION ALL SELECT 'offices_without_sections', (SELECT count(*) FROM offices
          WHERE office_id NOT IN (SELECT office_id FROM sections WHERE office_id IS NOT NULL))
UNION ALL SELECT 'raw_sections', (SELECT count(*) FROM section_extract)
UNION ALL SELECT 'clean_sections', (SELECT count(*) FROM sections)
UNION ALL SELECT 'link_pieces_before_filter', (SELECT count(*) FROM link_candidates)
UNION ALL SELECT 'clean_links', (SELECT count(*) FROM social_links)
UNION ALL SELECT 'links_empty_label', (SELECT count(*) FROM social_links WHERE platform = '')
