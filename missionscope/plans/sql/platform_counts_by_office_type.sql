-- Clean links and distinct offices per office type of the row holding the link cell, and platform.
WITH cells AS (
  SELECT sede_id, sede_tipo, string_split(redes_sociales, '  //  ') AS pieces
  FROM office_extract WHERE sede_id IS NOT NULL AND redes_sociales IS NOT NULL
), candidates AS (
  SELECT sede_id, sede_tipo, unnest(pieces[1:len(pieces) - 1]) AS url FROM cells
), links AS (
  SELECT sede_id, sede_tipo,
         CASE WHEN contains(url, 'twitter') OR contains(url, 'Twitter') THEN 'Twitter'
              WHEN contains(url, 'instagram') OR contains(url, 'Instagram') THEN 'Instagram'
              WHEN contains(url, 'facebook') OR contains(url, 'Facebook') THEN 'Facebook'
              WHEN contains(url, 'linkedin') OR contains(url, 'Linkedin') THEN 'Linkedin'
              WHEN contains(url, 'flickr') OR contains(url, 'Flickr') THEN 'Flickr'
              WHEN contains(url, 'youtube') OR contains(url, 'Youtube') THEN 'Youtube'
              ELSE '' END AS platform
  FROM candidates
  WHERE starts_with(url, 'http') OR starts_with(url, 'www') OR starts_with(url, 'twitter')
     OR starts_with(url, 'Twitter') OR starts_with(url, 'facebook') OR starts_with(url, 'Facebook')
     OR starts_with(url, 'instagram') OR starts_with(url, 'Instagram') OR starts_with(url, 'linkedin')
)
SELECT sede_tipo AS office_type, platform, count(*) AS n_links, count(DISTINCT sede_id) AS n_offices
FROM links GROUP BY sede_tipo, platform
