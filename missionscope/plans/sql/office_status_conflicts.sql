-- Extract rows per office and status where the status differs from the master list's.
SELECT e.sede_id AS office_id, l.estado AS list_status, e.estado AS extract_status, count(*) AS n_rows
FROM office_extract e JOIN office_list l ON l.sede_id = e.sede_id
WHERE e.estado IS DISTINCT FROM l.estado
GROUP BY e.sede_id, l.estado, e.estado
