-- Codes with several names or regions, and names with several codes.
WITH r AS (
    SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS code, pais_castellano AS name,
           region_geografica AS region FROM office_extract
)
SELECT 'code_names' AS kind, code AS value, count(DISTINCT name) AS n_distinct, list_sort(list(DISTINCT name)) AS variants
FROM r WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY code HAVING count(DISTINCT name) >= 2
UNION ALL
SELECT 'code_regions', code, count(DISTINCT region), list_sort(list(DISTINCT region))
FROM r WHERE code IS NOT NULL AND region IS NOT NULL GROUP BY code HAVING count(DISTINCT region) >= 2
UNION ALL
SELECT 'name_codes', name, count(DISTINCT code), list_sort(list(DISTINCT code))
FROM r WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY name HAVING count(DISTINCT code) >= 2
