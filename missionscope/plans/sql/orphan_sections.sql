-- Clean sections whose office id is null or unknown to the office extract.
-- using: clean_model
SELECT office_id, section_name, 'null_office' AS reason FROM sections WHERE office_id IS NULL
UNION ALL
SELECT office_id, section_name, 'unknown_office' FROM sections
WHERE office_id IS NOT NULL AND office_id NOT IN (SELECT sede_id FROM office_extract WHERE sede_id IS NOT NULL)
