-- Office ids on several extract rows, with rows and distinct whole-row versions.
SELECT sede_id AS office_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT sede_id, count(*) AS copies FROM office_extract GROUP BY sede_id, sede_desc_castellano, sede_desc_ingles, pais_iso_2, pais_iso_3, pais_castellano, pais_ingles, region_geografica, ciudad_castellano, ciudad_ingles, estado, sede_tipo, direccion, telefono, redes_sociales) v
GROUP BY sede_id HAVING sum(copies) >= 2
