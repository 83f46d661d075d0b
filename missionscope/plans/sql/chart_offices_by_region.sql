-- Offices of the countries in the country summary, per region.
-- using: clean_model
SELECT r.region_name, CAST(sum(d.n_offices) AS BIGINT) AS n_offices
FROM country_detail d JOIN regions r ON r.region_id = d.region_id
GROUP BY r.region_name
ORDER BY n_offices DESC, region_name
