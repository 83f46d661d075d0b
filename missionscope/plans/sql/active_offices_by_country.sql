-- Master-list offices per fixed code by status.
SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code,
       count(*) FILTER (WHERE estado = 'Activo') AS n_active,
       count(*) FILTER (WHERE estado = 'Inactivo') AS n_inactive,
       count(*) FILTER (WHERE estado IS NULL OR estado NOT IN ('Activo', 'Inactivo')) AS n_other
FROM office_list GROUP BY ALL
