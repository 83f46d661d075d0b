-- Clean sections of known offices with each distinct version of the office's name, city and country.
-- using: clean_model
SELECT s.office_id, s.section_name, v.office_name, v.city, v.country_name
FROM sections s
JOIN (SELECT DISTINCT sede_id AS office_id, sede_desc_castellano AS office_name, ciudad_castellano AS city,
             pais_castellano AS country_name FROM office_extract WHERE sede_id IS NOT NULL) v
  ON v.office_id = s.office_id
ORDER BY country_name NULLS LAST, office_id NULLS LAST, section_name NULLS LAST, office_name NULLS LAST, city NULLS LAST
