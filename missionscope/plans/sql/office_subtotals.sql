WITH places AS (
    SELECT region_geografica AS region_name, CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code,
           sede_tipo AS office_type, 1 AS n_offices, NULL AS url,
    FROM office_extract
    UNION ALL
    SELECT region_geografica, CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END, sede_tipo, 0, piece
    FROM (SELECT *, unnest(string_split(redes_sociales, '  //  ')[:-2]) AS piece FROM office_extract)
    WHERE regexp_matches(piece, '^(http|www|[tT]witter|[fF]acebook|[iI]nstagram|linkedin)')
)
SELECT grouping(region_name) = 0 AS by_region, grouping(country_code) = 0 AS by_country, grouping(office_type) = 0 AS by_type,
       region_name, country_code, office_type, CAST(sum(n_offices) AS BIGINT) AS n_offices, count(url) AS n_links,
       count(DISTINCT url) AS n_urls
FROM places GROUP BY CUBE (region_name, country_code, office_type)
