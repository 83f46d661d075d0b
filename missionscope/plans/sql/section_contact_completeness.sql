-- Named sections per geographic region of their office, with how many give each contact field
-- (any row of the section with the field not blank after trimming spaces).
WITH pairs AS (
  SELECT sede_id AS office_id, sede_desc_castellano,
         max(CASE WHEN length(trim(titular)) > 0 THEN 1 ELSE 0 END) AS h,
         max(CASE WHEN length(trim(correo)) > 0 THEN 1 ELSE 0 END) AS e,
         max(CASE WHEN length(trim(telefono)) > 0 THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN length(trim(horario)) > 0 THEN 1 ELSE 0 END) AS o
  FROM section_extract
  WHERE sede_id IS NOT NULL AND sede_desc_castellano IS NOT NULL
  GROUP BY 1, 2
),
office_regions AS (
  SELECT DISTINCT sede_id AS office_id, region_geografica AS region_name
  FROM office_extract
  WHERE sede_id IS NOT NULL AND region_geografica IS NOT NULL
)
SELECT r.region_name,
       count(*) AS n_sections,
       CAST(sum(h) AS BIGINT) AS n_with_head,
       CAST(sum(e) AS BIGINT) AS n_with_email,
       CAST(sum(p) AS BIGINT) AS n_with_phone,
       CAST(sum(o) AS BIGINT) AS n_with_hours,
       sum(CASE WHEN h = 1 AND e = 1 AND p = 1 AND o = 1 THEN 1 ELSE 0 END) / count(*) AS share_complete
FROM pairs JOIN office_regions r ON r.office_id = pairs.office_id
GROUP BY r.region_name
ORDER BY r.region_name
