-- Offices only in the master list, only in the extract, or differing in a compared column.
WITH diffs AS (
    SELECT e.sede_id,
           bool_or(e.sede_desc_castellano IS DISTINCT FROM l.sede_desc_castellano) AS d1,
           bool_or(e.pais_iso_3 IS DISTINCT FROM l.pais_iso_3) AS d2,
           bool_or(e.pais_castellano IS DISTINCT FROM l.pais_castellano) AS d3,
           bool_or(e.estado IS DISTINCT FROM l.estado) AS d4,
           bool_or(e.sede_tipo IS DISTINCT FROM l.sede_tipo) AS d5
    FROM office_extract e JOIN office_list l ON l.sede_id = e.sede_id
    GROUP BY e.sede_id
)
SELECT sede_id AS office_id, 'list_only' AS status, []::VARCHAR[] AS changed_columns
FROM office_list WHERE sede_id NOT IN (SELECT sede_id FROM office_extract WHERE sede_id IS NOT NULL)
UNION ALL
SELECT DISTINCT sede_id, 'extract_only', []::VARCHAR[]
FROM office_extract WHERE sede_id NOT IN (SELECT sede_id FROM office_list)
UNION ALL
SELECT sede_id, 'changed',
       list_filter([CASE WHEN d1 THEN 'sede_desc_castellano' END, CASE WHEN d2 THEN 'pais_iso_3' END,
                    CASE WHEN d3 THEN 'pais_castellano' END, CASE WHEN d4 THEN 'estado' END,
                    CASE WHEN d5 THEN 'sede_tipo' END], lambda x: x IS NOT NULL)
FROM diffs WHERE d1 OR d2 OR d3 OR d4 OR d5
