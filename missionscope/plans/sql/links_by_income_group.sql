-- Office rows, rows with at least one clean link, and clean links, per income group of the host country.
-- using: clean_model
, per_row AS (
    SELECT CASE WHEN e.pais_iso_3 = 'GRB' THEN 'GBR' ELSE e.pais_iso_3 END AS country_code,
           CASE WHEN e.sede_id IS NOT NULL AND e.redes_sociales IS NOT NULL THEN
               len(list_filter(string_split(e.redes_sociales, '  //  ')[1:len(string_split(e.redes_sociales, '  //  ')) - 1],
                   lambda p: starts_with(p, 'http') OR starts_with(p, 'www') OR starts_with(p, 'twitter')
                   OR starts_with(p, 'Twitter') OR starts_with(p, 'facebook') OR starts_with(p, 'Facebook')
                   OR starts_with(p, 'instagram') OR starts_with(p, 'Instagram') OR starts_with(p, 'linkedin')))
           ELSE 0 END AS n_links
    FROM office_extract e
)
SELECT m.income_group, count(*) AS n_offices, count(*) FILTER (WHERE r.n_links > 0) AS n_offices_with_links,
       CAST(sum(r.n_links) AS BIGINT) AS n_links,
       count(*) FILTER (WHERE r.n_links > 0) / count(*) AS share_with_links
FROM per_row r LEFT JOIN country_meta m ON m.country_code = r.country_code
GROUP BY m.income_group
