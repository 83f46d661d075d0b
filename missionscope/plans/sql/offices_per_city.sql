-- Master-list offices and active offices per (fixed code, city).
SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, ciudad_castellano AS city,
       count(*) AS n_offices, count(*) FILTER (WHERE estado = 'Activo') AS n_active
FROM office_list GROUP BY ALL
