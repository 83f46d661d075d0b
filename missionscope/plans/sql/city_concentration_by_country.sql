-- Per fixed country code of the master list: offices, named cities, the largest city's offices and its share.
WITH per_city AS (
  SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, ciudad_castellano AS city,
         count(*) AS n
  FROM office_list GROUP BY ALL
)
SELECT country_code, CAST(sum(n) AS BIGINT) AS n_offices, count(city) AS n_cities,
       max(n) FILTER (WHERE city IS NOT NULL) AS max_city_offices,
       max(n) FILTER (WHERE city IS NOT NULL) / sum(n) AS top_city_share
FROM per_city GROUP BY country_code
