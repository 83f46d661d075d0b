-- Per region label: rows, cells, pieces before the last, kept, rejected and unterminated cells.
WITH cells AS (
    SELECT region_geografica,
           (sede_id IS NOT NULL AND redes_sociales IS NOT NULL) AS has_cell,
           redes_sociales AS cell,
           string_split(redes_sociales, '  //  ') AS pieces
    FROM office_extract
), per_row AS (
    SELECT region_geografica, has_cell, cell,
           CASE WHEN has_cell THEN len(pieces) - 1 END AS n_pieces,
           CASE WHEN has_cell THEN len(list_filter(pieces[1:len(pieces) - 1], lambda p: starts_with(p, 'http') OR starts_with(p, 'www')
                OR starts_with(p, 'twitter') OR starts_with(p, 'Twitter') OR starts_with(p, 'facebook')
                OR starts_with(p, 'Facebook') OR starts_with(p, 'instagram') OR starts_with(p, 'Instagram')
                OR starts_with(p, 'linkedin'))) END AS n_kept
    FROM cells
)
SELECT region_geografica, count(*) AS n_rows, count(*) FILTER (WHERE has_cell) AS n_cells,
       CAST(coalesce(sum(n_pieces), 0) AS BIGINT) AS n_pieces, CAST(coalesce(sum(n_kept), 0) AS BIGINT) AS n_kept,
       CAST(coalesce(sum(n_pieces), 0) - coalesce(sum(n_kept), 0) AS BIGINT) AS n_rejected,
       count(*) FILTER (WHERE has_cell AND cell <> '' AND NOT ends_with(cell, '  //  ')) AS n_lost
FROM per_row GROUP BY region_geografica
