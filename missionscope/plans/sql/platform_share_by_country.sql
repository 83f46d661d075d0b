-- Links per (fixed country code, platform) and their share of the country's links.
-- using: clean_model
, per_pair AS (
    SELECT CASE WHEN pais_iso_3 = 'GRB' THEN 'GBR' ELSE pais_iso_3 END AS country_code, platform, count(*) AS n_links
    FROM row_links GROUP BY ALL
)
SELECT country_code, platform, n_links, n_links / sum(n_links) OVER (PARTITION BY country_code) AS share FROM per_pair
