-- Region dimension: distinct region labels numbered in byte order, null last.
SELECT CAST(row_number() OVER (ORDER BY region_name ASC NULLS LAST) AS BIGINT) AS region_id, region_name
FROM (SELECT DISTINCT region_geografica AS region_name FROM office_extract) AS labels
