-- (office, section name) pairs on several raw rows: rows, distinct heads, exact copies.
SELECT sede_id AS office_id, sede_desc_castellano AS section_name, count(*) AS n_rows,
       count(DISTINCT titular) AS n_heads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM section_extract x
                   WHERE x.sede_id IS NOT DISTINCT FROM s.sede_id
                     AND x.sede_desc_castellano IS NOT DISTINCT FROM s.sede_desc_castellano)) AS n_exact_copies
FROM section_extract s
GROUP BY sede_id, sede_desc_castellano HAVING count(*) >= 2
