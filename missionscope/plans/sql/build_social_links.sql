-- Link pieces before the last one of each cell, kept when they start with a URL-like prefix.
WITH cells AS (
    SELECT sede_id, string_split(redes_sociales, '  //  ') AS pieces
    FROM office_extract WHERE sede_id IS NOT NULL AND redes_sociales IS NOT NULL
), candidates AS (
    SELECT sede_id AS office_id, unnest(pieces[1:len(pieces) - 1]) AS url FROM cells
)
SELECT office_id, url FROM candidates
WHERE starts_with(url, 'http') OR starts_with(url, 'www') OR starts_with(url, 'twitter')
   OR starts_with(url, 'Twitter') OR starts_with(url, 'facebook') OR starts_with(url, 'Facebook')
   OR starts_with(url, 'instagram') OR starts_with(url, 'Instagram') OR starts_with(url, 'linkedin')
