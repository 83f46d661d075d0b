-- Master-list offices per (type, status).
SELECT sede_tipo, estado, count(*) AS n_offices FROM office_list GROUP BY sede_tipo, estado
