-- Office rows, rows with at least one clean link, clean links and the share with links, per office type.
SELECT sede_tipo, count(*) AS n_offices, count(*) FILTER (WHERE n_links > 0) AS n_offices_with_links,
       CAST(sum(n_links) AS BIGINT) AS n_links, count(*) FILTER (WHERE n_links > 0) / count(*) AS share_with_links
FROM (
    SELECT sede_tipo,
           CASE WHEN sede_id IS NOT NULL AND redes_sociales IS NOT NULL THEN
               len(list_filter(string_split(redes_sociales, '  //  ')[1:len(string_split(redes_sociales, '  //  ')) - 1],
                   lambda p: starts_with(p, 'http') OR starts_with(p, 'www') OR starts_with(p, 'twitter')
                   OR starts_with(p, 'Twitter') OR starts_with(p, 'facebook') OR starts_with(p, 'Facebook')
                   OR starts_with(p, 'instagram') OR starts_with(p, 'Instagram') OR starts_with(p, 'linkedin')))
           ELSE 0 END AS n_links
    FROM office_extract
) r
GROUP BY sede_tipo
