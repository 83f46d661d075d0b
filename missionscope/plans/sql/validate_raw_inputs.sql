-- Failing rows per named check of the three raw inputs.
SELECT 'office_extract' AS "table", 'null_sede_id' AS "check", count(*) FILTER (WHERE sede_id IS NULL) AS n_failing FROM office_extract
UNION ALL
SELECT 'office_extract', 'repeated_row', (SELECT count(*) FROM office_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM office_extract))
UNION ALL
SELECT 'office_extract', 'miscoded_country', count(*) FILTER (WHERE pais_iso_3 = 'GRB') FROM office_extract
UNION ALL
SELECT 'office_extract', 'null_country_field',
       count(*) FILTER (WHERE pais_iso_3 IS NULL OR pais_castellano IS NULL OR region_geografica IS NULL) FROM office_extract
UNION ALL
SELECT 'section_extract', 'null_sede_id', count(*) FILTER (WHERE sede_id IS NULL) FROM section_extract
UNION ALL
SELECT 'section_extract', 'unknown_office', count(*) FILTER (WHERE sede_id IS NOT NULL
       AND sede_id NOT IN (SELECT sede_id FROM office_extract WHERE sede_id IS NOT NULL)) FROM section_extract
UNION ALL
SELECT 'section_extract', 'repeated_row', (SELECT count(*) FROM section_extract) - (SELECT count(*) FROM (SELECT DISTINCT * FROM section_extract))
UNION ALL
SELECT 'gdp_indicator', 'duplicate_code', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM gdp_indicator GROUP BY country_code HAVING count(*) > 1)
