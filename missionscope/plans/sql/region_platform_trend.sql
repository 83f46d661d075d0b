-- Every export date with every (region, platform) pair that has a link on any date.
WITH pieces AS (
    SELECT sede_id, extract_date, region_geografica, string_split(redes_sociales, '  //  ') AS p
    FROM office_snapshots WHERE redes_sociales IS NOT NULL
), candidates AS (
    SELECT sede_id, extract_date, region_geografica, unnest(p[1:len(p) - 1]) AS url FROM pieces
), links AS (
    SELECT *, CASE WHEN regexp_matches(url, '[tT]witter') THEN 'Twitter'
                   WHEN regexp_matches(url, '[iI]nstagram') THEN 'Instagram'
                   WHEN regexp_matches(url, '[fF]acebook') THEN 'Facebook'
                   WHEN regexp_matches(url, '[lL]inkedin') THEN 'Linkedin'
                   WHEN regexp_matches(url, '[fF]lickr') THEN 'Flickr'
                   WHEN regexp_matches(url, '[yY]outube') THEN 'Youtube' ELSE '' END AS platform
    FROM candidates
    WHERE regexp_matches(url, '^(http|www|twitter|Twitter|facebook|Facebook|instagram|Instagram|linkedin)')
), grid AS (
    SELECT * FROM (SELECT DISTINCT extract_date FROM office_snapshots), (SELECT DISTINCT region_geografica, platform FROM links)
), counted AS (
    SELECT g.extract_date, g.region_geografica, g.platform, count(l.url) AS n_links, count(DISTINCT l.sede_id) AS n_offices
    FROM grid g LEFT JOIN links l ON l.extract_date = g.extract_date AND l.platform = g.platform
         AND l.region_geografica IS NOT DISTINCT FROM g.region_geografica
    GROUP BY ALL
)
SELECT *, n_links - lag(n_links) OVER (PARTITION BY region_geografica, platform ORDER BY extract_date) AS change FROM counted
