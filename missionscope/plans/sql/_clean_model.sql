-- Shared definitions of the clean model, prepended to the report queries.
WITH regions AS (
    SELECT CAST(row_number() OVER (ORDER BY region_name ASC NULLS LAST) AS BIGINT) AS region_id, region_name
    FROM (SELECT DISTINCT region_geografica AS region_name FROM office_extract) AS labels
), countries AS (
    SELECT t.country_code, t.country_name, r.region_id, g.y2022 AS gdp
    FROM (SELECT DISTINCT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code,
                 pais_castellano AS country_name, region_geografica AS region_name
          FROM office_extract) t
    JOIN gdp_indicator g ON g.country_code = t.country_code
    JOIN regions r ON r.region_name = t.region_name
    WHERE t.country_name IS NOT NULL AND g.y2022 IS NOT NULL
), offices AS (
    SELECT sede_id AS office_id, sede_desc_castellano AS office_name,
           CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code
    FROM office_extract
), sections AS (
    SELECT DISTINCT sede_id AS office_id, sede_desc_castellano AS section_name FROM section_extract
), link_cells AS (
    SELECT sede_id, region_geografica, pais_iso_3, string_split(redes_sociales, '  //  ') AS pieces
    FROM office_extract WHERE sede_id IS NOT NULL AND redes_sociales IS NOT NULL
), link_candidates AS (
    SELECT sede_id AS office_id, region_geografica, pais_iso_3, unnest(pieces[1:len(pieces) - 1]) AS url FROM link_cells
), row_links AS (
    SELECT office_id, url, region_geografica, pais_iso_3,
           CASE WHEN contains(url, 'twitter') OR contains(url, 'Twitter') THEN 'Twitter'
                WHEN contains(url, 'instagram') OR contains(url, 'Instagram') THEN 'Instagram'
                WHEN contains(url, 'facebook') OR contains(url, 'Facebook') THEN 'Facebook'
                WHEN contains(url, 'linkedin') OR contains(url, 'Linkedin') THEN 'Linkedin'
                WHEN contains(url, 'flickr') OR contains(url, 'Flickr') THEN 'Flickr'
                WHEN contains(url, 'youtube') OR contains(url, 'Youtube') THEN 'Youtube'
                ELSE '' END AS platform
    FROM link_candidates
    WHERE starts_with(url, 'http') OR starts_with(url, 'www') OR starts_with(url, 'twitter')
       OR starts_with(url, 'Twitter') OR starts_with(url, 'facebook') OR starts_with(url, 'Facebook')
       OR starts_with(url, 'instagram') OR starts_with(url, 'Instagram') OR starts_with(url, 'linkedin')
), social_links AS (
    SELECT office_id, url, platform FROM row_links
), section_counts AS (
    SELECT office_id, count(*) AS n_sections FROM sections WHERE office_id IS NOT NULL GROUP BY office_id
), country_detail AS (
    SELECT c.country_code, c.country_name, c.region_id, c.gdp,
           CAST(coalesce(o.n_offices, 0) AS BIGINT) AS n_offices, o.avg_sections
    FROM countries c
    LEFT JOIN (
        SELECT f.country_code, count(*) AS n_offices, avg(coalesce(s.n_sections, 0)) AS avg_sections
        FROM offices f LEFT JOIN section_counts s ON s.office_id = f.office_id
        WHERE f.country_code IS NOT NULL
        GROUP BY f.country_code
    ) o ON o.country_code = c.country_code
)
