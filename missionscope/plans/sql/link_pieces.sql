-- Every piece of every link cell, with position, last flag and kept flag.
WITH cells AS (
    SELECT sede_id, string_split(redes_sociales, '  //  ') AS pieces
    FROM office_extract WHERE sede_id IS NOT NULL AND redes_sociales IS NOT NULL
), exploded AS (
    SELECT sede_id AS office_id, len(pieces) AS n, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS pos
    FROM cells
)
SELECT office_id, CAST(pos AS INTEGER) AS position, piece, pos = n AS is_last,
       (pos < n AND (starts_with(piece, 'http') OR starts_with(piece, 'www') OR starts_with(piece, 'twitter')
        OR starts_with(piece, 'Twitter') OR starts_with(piece, 'facebook') OR starts_with(piece, 'Facebook')
        OR starts_with(piece, 'instagram') OR starts_with(piece, 'Instagram') OR starts_with(piece, 'linkedin'))) AS kept
FROM exploded
