WITH dates AS (
    SELECT extract_date, lag(extract_date) OVER w AS before, lead(extract_date) OVER w AS after
    FROM (SELECT DISTINCT extract_date FROM office_snapshots) WINDOW w AS (ORDER BY extract_date)
)
SELECT *, false AS restored FROM office_snapshots
UNION ALL
SELECT DISTINCT s.sede_id, d.extract_date, s.sede_desc_castellano, s.pais_iso_3, s.pais_castellano, s.region_geografica,
       s.estado, s.sede_tipo, s.redes_sociales, true
FROM dates d JOIN office_snapshots s ON s.extract_date = d.before
WHERE NOT EXISTS (SELECT 1 FROM office_snapshots o WHERE o.sede_id = s.sede_id AND o.extract_date = d.extract_date)
  AND CASE WHEN d.after IS NULL THEN s.sede_id IN (SELECT sede_id FROM office_extract)
           ELSE EXISTS (SELECT 1 FROM office_snapshots o WHERE o.sede_id = s.sede_id AND o.extract_date = d.after) END
