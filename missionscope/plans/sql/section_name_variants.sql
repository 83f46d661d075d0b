-- Section names equal after trimming, collapsing white space and lower-casing, with several spellings.
WITH spellings AS (
    SELECT sede_desc_castellano AS raw, count(*) AS n,
           lower(regexp_replace(regexp_replace(sede_desc_castellano, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normal_name
    FROM section_extract WHERE sede_desc_castellano IS NOT NULL GROUP BY sede_desc_castellano
)
SELECT normal_name, count(*) AS n_variants, CAST(sum(n) AS BIGINT) AS n_rows, arg_min(raw, (-n, raw)) AS most_common
FROM spellings GROUP BY normal_name HAVING count(*) >= 2
