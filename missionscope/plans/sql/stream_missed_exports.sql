WITH dates AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS place FROM (SELECT DISTINCT extract_date FROM office_snapshots)
), seen AS (
    SELECT DISTINCT sede_id, extract_date, place FROM office_snapshots JOIN dates USING (extract_date)
), runs AS (
    SELECT sede_id AS office_id, extract_date AS last_seen,
           coalesce(lead(place) OVER w, (SELECT count(*) + 1 FROM dates)) - place - 1 AS n_missed, lead(extract_date) OVER w AS back_on
    FROM seen WINDOW w AS (PARTITION BY sede_id ORDER BY place)
)
SELECT * FROM runs WHERE n_missed >= 2
