-- Rank of each clean country by GDP within its region, ties sharing a rank.
-- using: clean_model
SELECT r.region_name, c.country_code, c.country_name, c.gdp,
       CAST(rank() OVER (PARTITION BY c.region_id ORDER BY c.gdp DESC) AS INTEGER) AS rank_in_region,
       count(*) OVER (PARTITION BY c.region_id) AS n_in_region
FROM countries c JOIN regions r ON r.region_id = c.region_id
