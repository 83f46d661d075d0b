-- Distinct office rows whose id has no row in the section extract.
-- using: clean_model
SELECT DISTINCT office_id, office_name, country_code FROM offices
WHERE office_id NOT IN (SELECT sede_id FROM section_extract WHERE sede_id IS NOT NULL)
