-- Links and offices per (region label, platform).
-- using: clean_model
SELECT region_geografica, platform, count(*) AS n_links, count(DISTINCT office_id) AS n_offices
FROM row_links GROUP BY region_geografica, platform
