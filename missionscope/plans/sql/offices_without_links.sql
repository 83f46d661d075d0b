-- Office ids without clean links and why.
-- using: clean_model
, per_office AS (
    SELECT sede_id AS office_id,
           bool_or(redes_sociales IS NOT NULL AND redes_sociales <> '') AS has_cell,
           bool_or(redes_sociales IS NOT NULL AND len(string_split(redes_sociales, '  //  ')) > 1) AS has_before_last
    FROM office_extract GROUP BY sede_id
)
SELECT office_id, CASE WHEN NOT has_cell THEN 'no_cell' WHEN has_before_last THEN 'all_rejected' ELSE 'only_last_piece' END AS reason
FROM per_office WHERE office_id NOT IN (SELECT office_id FROM social_links)
