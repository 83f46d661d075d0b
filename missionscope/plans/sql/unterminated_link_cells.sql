-- Rows whose non-empty link cell lacks the final separator: the lost piece and the links kept.
SELECT sede_id AS office_id, pieces[len(pieces)] AS lost_piece,
       CAST(len(list_filter(pieces[1:len(pieces) - 1], lambda p: starts_with(p, 'http') OR starts_with(p, 'www')
            OR starts_with(p, 'twitter') OR starts_with(p, 'Twitter') OR starts_with(p, 'facebook')
            OR starts_with(p, 'Facebook') OR starts_with(p, 'instagram') OR starts_with(p, 'Instagram')
            OR starts_with(p, 'linkedin'))) AS BIGINT) AS n_kept
FROM (SELECT sede_id, redes_sociales, string_split(redes_sociales, '  //  ') AS pieces FROM office_extract
      WHERE sede_id IS NOT NULL AND redes_sociales IS NOT NULL AND redes_sociales <> ''
        AND NOT ends_with(redes_sociales, '  //  ')) r
