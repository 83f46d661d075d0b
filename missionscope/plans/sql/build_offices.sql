-- Every office row: id, name and the fixed country code.
SELECT sede_id AS office_id, sede_desc_castellano AS office_name,
       CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code
FROM office_extract
