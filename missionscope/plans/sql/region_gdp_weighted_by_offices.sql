-- Per region: offices, mean GDP over countries and over offices.
-- using: clean_model
SELECT r.region_name, CAST(sum(d.n_offices) AS BIGINT) AS n_offices, avg(d.gdp) AS avg_gdp_by_country,
       CASE WHEN sum(d.n_offices) = 0 THEN NULL ELSE sum(d.gdp * d.n_offices) / sum(d.n_offices) END AS avg_gdp_by_office
FROM country_detail d JOIN regions r ON r.region_id = d.region_id
GROUP BY r.region_name
