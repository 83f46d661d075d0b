-- A run of a state ends where an export date passes without it.
WITH dates AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous
    FROM (SELECT DISTINCT extract_date FROM office_snapshots)
), states AS (
    SELECT DISTINCT sede_id AS office_id, sede_desc_castellano AS office_name,
           CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code,
           estado AS status, sede_tipo AS office_type, extract_date
    FROM office_snapshots
), marked AS (
    SELECT s.*, lag(s.extract_date) OVER w IS DISTINCT FROM d.previous OR d.previous IS NULL AS starts
    FROM states s JOIN dates d USING (extract_date)
    WINDOW w AS (PARTITION BY office_id, office_name, country_code, status, office_type ORDER BY s.extract_date)
), runs AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (
        PARTITION BY office_id, office_name, country_code, status, office_type ORDER BY extract_date) AS run
    FROM marked
)
SELECT office_id, office_name, country_code, status, office_type,
       min(extract_date) AS first_seen, max(extract_date) AS last_seen,
       max(extract_date) = (SELECT max(extract_date) FROM dates) AS is_current
FROM runs GROUP BY office_id, office_name, country_code, status, office_type, run
