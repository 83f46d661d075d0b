-- Each office's distinct states on its own latest export date.
SELECT DISTINCT sede_id AS office_id, sede_desc_castellano AS office_name,
       CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code,
       estado AS status, sede_tipo AS office_type, extract_date AS last_seen
FROM office_snapshots s
WHERE extract_date = (SELECT max(extract_date) FROM office_snapshots o WHERE o.sede_id = s.sede_id)
