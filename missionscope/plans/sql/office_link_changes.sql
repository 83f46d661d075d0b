-- Links of earlier exports that are no piece of the office's current cells.
WITH pieces AS (
    SELECT sede_id, extract_date, string_split(redes_sociales, '  //  ') AS p FROM office_snapshots WHERE redes_sociales IS NOT NULL
), earlier AS (
    SELECT sede_id AS office_id, unnest(p[1:len(p) - 1]) AS url, extract_date FROM pieces
), kept AS (
    SELECT office_id, url, min(extract_date) AS first_seen, max(extract_date) AS last_seen
    FROM earlier
    WHERE regexp_matches(url, '^(http|www|twitter|Twitter|facebook|Facebook|instagram|Instagram|linkedin)')
    GROUP BY office_id, url
), present AS (
    SELECT DISTINCT sede_id AS office_id, unnest(string_split(redes_sociales, '  //  ')) AS url FROM office_extract
)
SELECT office_id, url,
       CASE WHEN regexp_matches(url, '[tT]witter') THEN 'Twitter'
            WHEN regexp_matches(url, '[iI]nstagram') THEN 'Instagram'
            WHEN regexp_matches(url, '[fF]acebook') THEN 'Facebook'
            WHEN regexp_matches(url, '[lL]inkedin') THEN 'Linkedin'
            WHEN regexp_matches(url, '[fF]lickr') THEN 'Flickr'
            WHEN regexp_matches(url, '[yY]outube') THEN 'Youtube' ELSE '' END AS platform,
       first_seen, last_seen,
       NOT EXISTS (SELECT 1 FROM office_extract e WHERE e.sede_id = k.office_id) AS office_gone
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.office_id = k.office_id AND p.url = k.url)
